"""Queries that map source codes to standard concepts and explore the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.model import CONDITION, PROCEDURE, RAW_EVENT_TIMES
from wardhouse.operators import hierarchy, suggestions, vocabulary
from wardhouse.operators.cdm import build_cdm_without_keys
from wardhouse.operators.labels import build_label_dictionary
from wardhouse.plans import mapping
from wardhouse.plans.mapping import CONCEPT_MAP_TABLE
from wardhouse.queries.inputs import build_scratch_warehouse
from wardhouse.records import RawRecords
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import open_tables


def remap_cdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the concept map to a newly built warehouse and report the updates per domain."""
    tables = open_tables(spark, data_dir)
    warehouse_path = build_scratch_warehouse(spark, tables, vocabulary.DOMAIN_TABLES)
    return mapping.remap_warehouse(tables[CONCEPT_MAP_TABLE], warehouse_path).report


def export_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the codes left unmapped by the concept map as CSV per domain, and return them."""
    tables = open_tables(spark, data_dir)
    remapped = vocabulary.remap_cdm(
        build_cdm_without_keys(tables), tables[CONCEPT_MAP_TABLE]
    )
    return mapping.export_unmapped_codes(
        remapped, scratch_path(spark, "hand-off")
    ).report


def apply_concept_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map procedures using CCAM, falling back to ICD10_FR for rows that remain unmapped."""
    tables = open_tables(spark, data_dir)
    code_col = PROCEDURE.column("code")
    concept_col = PROCEDURE.column("concept_id")
    df = build_cdm_without_keys(tables)[PROCEDURE.table].select(
        "patient", "procedure_date", code_col, concept_col
    )
    for vocabulary_id in ("CCAM", "ICD10_FR"):
        df = vocabulary.apply_concept_map(
            df,
            tables[CONCEPT_MAP_TABLE],
            code_col,
            concept_col,
            vocabulary_id,
            mapped_by="mapped_by",
        )
    return df


def unmapped_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows per domain that the concept map leaves unmapped."""
    tables = open_tables(spark, data_dir)
    return vocabulary.unmapped_ratio(
        vocabulary.remap_cdm(build_cdm_without_keys(tables), tables[CONCEPT_MAP_TABLE])
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped rows per table and overall, before and after applying the concept map."""
    tables = open_tables(spark, data_dir)
    return vocabulary.mapping_coverage(
        build_cdm_without_keys(tables), tables[CONCEPT_MAP_TABLE]
    )


def concept_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each active code in the concept map has exactly one valid standard target."""
    tables = open_tables(spark, data_dir)
    return vocabulary.concept_map_audit(tables[CONCEPT_MAP_TABLE], tables["concept"])


def map_standard_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every code in use to its standard concepts via ``concept_relationship``."""
    tables = open_tables(spark, data_dir)
    return vocabulary.map_standard_concepts(
        RawRecords(tables), tables["concept"], tables["concept_relationship"]
    )


def unmapped_code_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped codes by the number of affected rows."""
    tables = open_tables(spark, data_dir)
    return vocabulary.unmapped_code_worklist(
        RawRecords(tables), tables[CONCEPT_MAP_TABLE]
    )


def concept_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five candidate concepts per unmapped condition label, by token overlap."""
    tables = open_tables(spark, data_dir)
    labels = RawRecords(tables).labels(CONDITION)
    return suggestions.concept_candidates(
        labels, tables[CONCEPT_MAP_TABLE], tables["concept"]
    )


def suggest_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five concepts per unmapped code, learned from the accepted mappings."""
    tables = open_tables(spark, data_dir)
    label_dictionary = build_label_dictionary(tables, RAW_EVENT_TIMES)
    return suggestions.suggest_concepts(
        label_dictionary, tables[CONCEPT_MAP_TABLE], tables["concept"]
    )


def concept_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary's full ancestor table."""
    tables = open_tables(spark, data_dir)
    return hierarchy.concept_ancestors(
        tables["concept"], tables["concept_relationship"]
    )


def concept_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deprecated concept's current replacement and the affected concept map rows."""
    tables = open_tables(spark, data_dir)
    return hierarchy.concept_replacements(
        tables["concept"], tables["concept_relationship"], tables[CONCEPT_MAP_TABLE]
    )


def concept_rollup_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and condition records per concept, including its descendants."""
    tables = open_tables(spark, data_dir)
    return hierarchy.concept_rollup_prevalence(
        RawRecords(tables), tables[CONCEPT_MAP_TABLE], tables["concept_relationship"]
    )
