"""Map source codes to standard concepts and report mapping coverage."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.concepts import recode
from wardhouse.functions.counting import percentage, total
from wardhouse.model import DEFAULT_SOURCE_VOCABULARY, DOMAINS, UNMAPPED
from wardhouse.operators.numbering import assign_ordered_ids
from wardhouse.operators.relational import (
    create_literal_df,
    lookup,
    count_table_rows,
    sum_by_key,
    union_all,
)
from wardhouse.records import Records, require_raw_column
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Tables

logger = logging.getLogger(__name__)

# One source vocabulary for all domains, or one per domain table.
Vocabularies = str | Mapping[str, str]

DOMAIN_TABLES = [domain.table for domain in DOMAINS]
# The concept column of each table whose coverage is reported.
CONCEPT_COLUMNS = {
    "person": "gender_concept_id",
    "visit_occurrence": "visit_concept_id",
    **{domain.table: domain.column("concept_id") for domain in DOMAINS},
}
_CODE_COLUMNS = {domain.table: domain.column("code") for domain in DOMAINS}


def is_active() -> Column:
    """Return a predicate for concepts, relationships or mappings that are not invalidated."""
    return F.isnull("invalid_reason")


def filter_standard_concepts(concepts: DataFrame) -> DataFrame:
    """Return the active standard concepts, which are the valid mapping targets."""
    return concepts.filter((F.col("standard_concept") == "S") & is_active())


def get_active_relationships(
    relationships: DataFrame, relationship_id: str, source_col: str, target_col: str
) -> DataFrame:
    """Return active relationships of one type as ``source_col, target_col`` concept id pairs."""
    active = relationships.filter(
        (F.col("relationship_id") == relationship_id) & is_active()
    )
    return active.select("concept_id_1", "concept_id_2").toDF(source_col, target_col)


def get_valid_mappings(
    concept_map: DataFrame, vocabulary: str = DEFAULT_SOURCE_VOCABULARY
) -> DataFrame:
    """Return the lowest active, non-zero ``target_concept_id`` for each ``source_code``."""
    is_applicable = (F.col("source_vocabulary_id") == vocabulary) & is_active()
    return (
        concept_map.filter(is_applicable & (F.col("target_concept_id") != UNMAPPED))
        .groupBy("source_code")
        .agg(F.min("target_concept_id").cast("long").alias("target_concept_id"))
    )


def filter_unmapped(
    df: DataFrame, concept_map: DataFrame, vocabulary: str = DEFAULT_SOURCE_VOCABULARY
) -> DataFrame:
    """Return the rows whose ``source_code`` has no valid mapping."""
    return lookup(
        df, get_valid_mappings(concept_map, vocabulary), "source_code", "left_anti"
    )


def apply_concept_map(
    df: DataFrame,
    concept_map: DataFrame,
    source_col: str,
    concept_col: str,
    vocabulary: str = DEFAULT_SOURCE_VOCABULARY,
    mapped_by: str | None = None,
) -> DataFrame:
    """Set ``concept_col`` from the concept map where it is still 0, preserving the row count.

    The column becomes a ``bigint``, as local concept ids can exceed 32 bits. If ``mapped_by`` names
    a new or existing column, it is set to the vocabulary name in the updated rows.
    """
    targets = get_valid_mappings(concept_map, vocabulary).toDF(source_col, "_target")
    should_update = (F.col(concept_col) == UNMAPPED) & F.col("_target").isNotNull()
    updates = {
        concept_col: F.when(should_update, F.col("_target")).otherwise(
            F.col(concept_col)
        )
    }
    if mapped_by is not None:
        existing_value = F.col(mapped_by) if mapped_by in df.columns else None
        updates[mapped_by] = F.when(should_update, vocabulary).otherwise(existing_value)
    mapped = lookup(df, targets, source_col, "left").withColumns(updates)
    return mapped.select(*dict.fromkeys([*df.columns, *updates]))


def get_source_vocabulary(table: str, vocabularies: Vocabularies) -> str:
    """Return the source vocabulary whose mappings apply to a table."""
    if isinstance(vocabularies, str):
        return vocabularies
    return vocabularies.get(table, DEFAULT_SOURCE_VOCABULARY)


def remap_cdm(
    cdm: Tables,
    concept_map: DataFrame,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> dict[str, DataFrame]:
    """Run `apply_concept_map` on each of the five domain tables."""
    return {
        name: apply_concept_map(
            cdm[name],
            concept_map,
            _CODE_COLUMNS[name],
            CONCEPT_COLUMNS[name],
            get_source_vocabulary(name, vocabularies),
        )
        for name in DOMAIN_TABLES
    }


def count_mapped_rows(cdm: Tables) -> DataFrame:
    """Count the mapped rows in each domain table, as ``table_name, mapped_count``."""
    mapped = {
        t: cdm[t].filter(F.col(CONCEPT_COLUMNS[t]) != UNMAPPED) for t in DOMAIN_TABLES
    }
    return count_table_rows(mapped).toDF("table_name", "mapped_count")


def count_concept_usage(
    cdm: Tables, tables: list[str], table_col: str = "domain"
) -> DataFrame:
    """Return the ``row_count`` per table, ``source_code`` and ``concept_id``.

    All rows in a group map identically, so reports can apply the concept map to these aggregates.
    """
    null_code = F.lit(None).cast("string")
    codes = union_all(
        cdm[name]
        .select(F.lit(name), _CODE_COLUMNS.get(name, null_code), CONCEPT_COLUMNS[name])
        .toDF(table_col, "source_code", "concept_id")
        for name in tables
    )
    return codes.groupBy(*codes.columns).agg(F.count("*").alias("row_count"))


def build_remap_report(
    before: Tables,
    after: Tables,
    concept_map: DataFrame,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> DataFrame:
    """Count updated rows, unmapped rows and rows a rerun would update, per domain and in total."""
    vocabulary_by_table = {
        name: get_source_vocabulary(name, vocabularies) for name in DOMAIN_TABLES
    }
    targets = union_all(
        get_valid_mappings(concept_map, vocabulary).withColumn(
            "vocabulary", F.lit(vocabulary)
        )
        for vocabulary in dict.fromkeys(vocabulary_by_table.values())
    )
    usage_after = (
        count_concept_usage(after, DOMAIN_TABLES)
        .withColumn("vocabulary", recode("domain", vocabulary_by_table))
        .join(targets, ["vocabulary", "source_code"], "left")
    )
    usage_before = count_concept_usage(before, DOMAIN_TABLES).withColumnRenamed(
        "row_count", "earlier_count"
    )
    all_domains = create_literal_df(
        usage_after.sparkSession, zip(DOMAIN_TABLES), "domain string"
    )
    is_unmapped = F.col("concept_id") == UNMAPPED
    unmapped_count = total("row_count", is_unmapped)
    is_mappable = is_unmapped & F.col("target_concept_id").isNotNull()
    return (
        union_all([usage_after, usage_before, all_domains])
        .withColumn("domain", F.explode(F.array("domain", F.lit("total"))))
        .groupBy("domain")
        .agg(
            total("row_count").alias("row_count"),
            (total("earlier_count", is_unmapped) - unmapped_count).alias(
                "updated_count"
            ),
            unmapped_count.alias("unmapped_count"),
            percentage(unmapped_count, total("row_count")).alias("unmapped_pct"),
            F.count_distinct(F.when(~is_unmapped, F.col("concept_id"))).alias(
                "concept_count"
            ),
            total("row_count", is_mappable).alias("rerun_updated_count"),
        )
    )


def unmapped_codes(
    cdm: Tables, vocabulary: str = DEFAULT_SOURCE_VOCABULARY
) -> DataFrame:
    """Return each domain's distinct codes with concept id 0, as a concept map template."""
    return (
        count_concept_usage(cdm, DOMAIN_TABLES)
        .filter((F.col("concept_id") == UNMAPPED) & F.col("source_code").isNotNull())
        .select(
            "domain",
            "source_code",
            F.lit(vocabulary).alias("source_vocabulary_id"),
            F.col("source_code").alias("source_code_description"),
        )
    )


def _unmapped_row_count() -> Column:
    return F.when(F.col("concept_id") == UNMAPPED, F.col("row_count"))


def unmapped_ratio(cdm: Tables) -> DataFrame:
    """Return the percentage of each domain's rows with concept id 0, or 0 for an empty table."""
    counts = count_concept_usage(cdm, DOMAIN_TABLES).select(
        "domain", "row_count", _unmapped_row_count().alias("unmapped_count")
    )
    unmapped_pct = percentage("unmapped_count", "row_count")
    return sum_by_key(counts, "domain", DOMAIN_TABLES).withColumn(
        "unmapped_pct", unmapped_pct
    )


def _tables_with_concepts(cdm: Tables) -> list[str]:
    """List the `CONCEPT_COLUMNS` tables that exist with their concept and any code column."""
    return [
        name
        for name, column in CONCEPT_COLUMNS.items()
        if name in cdm
        and {column, _CODE_COLUMNS.get(name, column)}
        <= set(map(str.lower, cdm[name].columns))
    ]


def mapping_coverage(cdm: Tables, concept_map: DataFrame | None = None) -> DataFrame:
    """Count unmapped rows per table and ``overall``, before and after applying the concept map.

    A missing table is reported as a row of nulls and excluded from ``overall``.
    """
    available_tables = _tables_with_concepts(cdm)
    if available_tables:
        usage = count_concept_usage(cdm, available_tables, "table_name")
    else:
        schema = (
            "table_name string, source_code string, concept_id int, row_count bigint"
        )
        usage = create_literal_df(SparkSession.active(), [], schema)
    usage = usage.withColumn("before", _unmapped_row_count())
    if concept_map is not None:
        usage = apply_concept_map(usage, concept_map, "source_code", "concept_id")
    counts = usage.select(
        "table_name",
        "row_count",
        F.col("before").alias("unmapped_before"),
        _unmapped_row_count().alias("unmapped_after"),
    )
    coverage = sum_by_key(
        counts, "table_name", available_tables, "overall"
    ).withColumns(
        {
            "pct_before": percentage("unmapped_before", "row_count"),
            "pct_after": percentage("unmapped_after", "row_count"),
        }
    )
    missing_tables = [name for name in CONCEPT_COLUMNS if name not in available_tables]
    if not missing_tables:
        return coverage
    logger.warning(
        "Mapping coverage skips the missing tables: %s", ", ".join(missing_tables)
    )
    placeholder_rows = create_literal_df(
        coverage.sparkSession, zip(missing_tables), "table_name string"
    )
    return union_all([coverage, placeholder_rows])


def concept_map_audit(concept_map: DataFrame, concepts: DataFrame) -> DataFrame:
    """Check that each active code in a concept map has exactly one valid, standard target."""
    keys = ["source_vocabulary_id", "source_code"]
    target = F.nullif("target_concept_id", F.lit(UNMAPPED))
    codes = (
        concept_map.filter(is_active())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(target).alias("target_count"),
            F.min(target).alias("target_concept_id"),
        )
    )
    status = (
        F.when(F.col("target_count") == 0, "no_target")
        .when(F.col("target_count") > 1, "conflict")
        .when(F.isnull("concept_id"), "unknown_concept")
        .when(~is_active(), "retired_concept")
        .when(F.col("standard_concept") == "S", "ok")
        .otherwise("not_standard")
    )
    joined = codes.join(
        concepts, F.col("target_concept_id") == F.col("concept_id"), "left"
    )
    return joined.select(*codes.columns, status.alias("status"))


def _aggregate_code_counts(patient_counts: DataFrame) -> DataFrame:
    return patient_counts.groupBy("domain", F.col("code").alias("source_code")).agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("patient_count")
    )


def map_standard_concepts(
    records: Records, concepts: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Map each code in use to its standard concepts via "Maps to", or to 0 if it has none."""
    targets = (
        concepts.select(
            "vocabulary_id",
            F.col("concept_code").alias("source_code"),
            F.col("concept_id").alias("source_id"),
        )
        .join(
            get_active_relationships(
                relationships, "Maps to", "source_id", "concept_id"
            ),
            "source_id",
        )
        .join(
            filter_standard_concepts(concepts).select("concept_id"),
            "concept_id",
            "left_semi",
        )
        .select("vocabulary_id", "source_code", "concept_id")
        .distinct()
    )
    return (
        _aggregate_code_counts(records.histories(*DOMAINS))
        .withColumn(
            "vocabulary_id", recode("domain", {d.table: d.vocabulary for d in DOMAINS})
        )
        .join(targets, ["vocabulary_id", "source_code"], "left")
        .fillna({"concept_id": UNMAPPED})
        .select("domain", "source_code", "concept_id", "row_count", "patient_count")
    )


def unmapped_code_worklist(records: Records, concept_map: DataFrame) -> DataFrame:
    """Rank each domain's unmapped codes by the number of rows they affect."""
    keys = ["domain", "source_code"]
    coded_events = union_all(
        require_raw_column(records.all_events(domain), "description")
        .select(F.lit(domain.table), "code", "description", "patient")
        .toDF(*keys, "description", "patient")
        for domain in DOMAINS
    ).dropna(subset="source_code")
    unmapped = (
        filter_unmapped(coded_events, concept_map)
        .groupBy(*coded_events.columns)
        .count()
    )
    counts = materialize(records.known(unmapped))
    most_frequent = F.min(
        F.struct(F.isnull("description"), -F.col("rows"), "description")
    )
    labelled_codes = (
        counts.groupBy(*keys, "description")
        .agg(F.sum("count").alias("rows"))
        .groupBy(*keys)
        .agg(
            most_frequent["description"].alias("label"),
            F.sum("rows").alias("row_count"),
        )
    )
    patient_counts = counts.groupBy(*keys).agg(
        F.count_distinct("patient").alias("patient_count")
    )
    return _rank_by_row_count(labelled_codes.join(patient_counts, keys))


def _rank_by_row_count(codes: DataFrame) -> DataFrame:
    """Add each code's ``position`` in its domain, and the ``cumulative_share`` of rows up to it.

    Codes with equal row counts form a bucket. The window functions run over buckets, which keeps
    their partitions small: N rows yield at most sqrt(2N) buckets, however many codes there are.
    """
    sort_keys = ["domain", "_loss", "source_code"]
    ranked = assign_ordered_ids(
        codes.withColumn("_loss", -F.col("row_count")), sort_keys, "_place"
    )
    domain_window = Window.partitionBy("domain")
    buckets = (
        ranked.groupBy("domain", "_loss")
        .agg(F.min("_place").alias("first"), F.sum("row_count").alias("rows"))
        .withColumn(
            "rows_before",
            F.sum("rows").over(domain_window.orderBy("_loss")) - F.col("rows"),
        )
        .withColumn("domain_rows", F.sum("rows").over(domain_window))
        .withColumn("domain_first", F.min("first").over(domain_window))
    )
    global_rank = F.col("_place")
    cumulative_rows = F.col("rows_before") + (global_rank - F.col("first") + 1) * F.col(
        "row_count"
    )
    return lookup(ranked, buckets, ["domain", "_loss"]).select(
        *codes.columns,
        (global_rank - F.col("domain_first") + 1).alias("position"),
        (cumulative_rows / F.col("domain_rows")).alias("cumulative_share"),
    )
