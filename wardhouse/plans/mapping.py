"""Jobs that export unmapped codes and apply the completed concept map to the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model import DEFAULT_SOURCE_VOCABULARY
from wardhouse.operators.vocabulary import (
    DOMAIN_TABLES,
    Vocabularies,
    remap_cdm,
    build_remap_report,
    unmapped_codes,
)
from wardhouse.plans.outcome import JobResult, find_stale_folders
from wardhouse.session import map_concurrently
from wardhouse.sources.concept_map import CSV_OPTIONS, read_concept_map
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import Revision, Store
from wardhouse.sources.tables import Tables

logger = logging.getLogger(__name__)

CONCEPT_MAP_TABLE = "source_to_concept_map"


def remap_from_csv(
    spark: SparkSession,
    concept_map_path: str,
    warehouse_path: str,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> JobResult:
    """Run `remap_warehouse` with a CSV concept map. Nothing is written if the file is missing."""
    return remap_warehouse(
        read_concept_map(spark, concept_map_path), warehouse_path, vocabularies
    )


def remap_warehouse(
    concept_map: DataFrame,
    warehouse_path: str,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> JobResult:
    """Store the concept map and apply it to the five domain tables in a single commit."""
    before = Store(concept_map.sparkSession, warehouse_path).open("warehouse")
    revision = before.amend()
    write_remapped(revision, concept_map, vocabularies)
    after = revision.commit()
    return JobResult(
        build_remap_report(before, after, after[CONCEPT_MAP_TABLE], vocabularies),
        revision.path,
    )


def write_remapped(
    revision: Revision, concept_map: DataFrame, vocabularies: Vocabularies
) -> None:
    """Write the concept map and the remapped domain tables, and log the map's row count."""
    stored_map = revision.write(CONCEPT_MAP_TABLE, concept_map)
    logger.info("Concept map rows loaded: %d", stored_map.count())
    revision.write_all(remap_cdm(revision.tables, stored_map, vocabularies))


def export_unmapped_codes(
    cdm: Tables, output_path: str, vocabulary: str = DEFAULT_SOURCE_VOCABULARY
) -> JobResult:
    """Export unmapped codes as one CSV folder per domain, replacing the previous export."""
    codes = materialize(unmapped_codes(cdm, vocabulary))
    revision = Store(codes.sparkSession, output_path).replace()

    def write_domain(domain: str) -> None:
        domain_codes = (
            codes.filter(F.col("domain") == domain)
            .drop("domain")
            .orderBy("source_code")
        )
        revision.write(domain, domain_codes, "csv", **CSV_OPTIONS)

    map_concurrently(codes.sparkSession, write_domain, DOMAIN_TABLES)
    return JobResult(
        codes, revision.path, findings=find_stale_folders(revision.commit())
    )
