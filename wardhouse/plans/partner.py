"""Incrementally merge a partner site's export into the mapped warehouse.

Existing rows keep their ids and values, except that observation periods may be extended. New rows
continue each table's id sequence and are appended, so the cost scales with the size of the export.
All tables are updated in one commit, which records the export's fingerprint so that it is never
merged twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import MissingInputError
from wardhouse.functions.parsing import quoted
from wardhouse.model import (
    CDM_TABLES,
    DEFAULT_SOURCE_VOCABULARY,
    DOMAINS_BY_TABLE,
    LABELS_TABLE,
    PATIENT_TABLES,
    RAW_TABLES,
    id_column,
)
from wardhouse.operators import cdm, intake
from wardhouse.operators.labels import build_label_dictionary
from wardhouse.operators.profiling import get_dropped_rows
from wardhouse.operators.relational import (
    create_literal_df,
    count_table_rows,
    union_all,
)
from wardhouse.operators.rules import constraint_suite
from wardhouse.operators.staging import REQUIRED_COLUMNS
from wardhouse.operators.vocabulary import Vocabularies, count_mapped_rows, remap_cdm
from wardhouse.plans.build import (
    CONSTRAINT_RESULTS,
    DROPPED_ENCOUNTERS,
    VISIT_KEYS,
    cdm_overview,
)
from wardhouse.plans.mapping import CONCEPT_MAP_TABLE
from wardhouse.plans.outcome import JobResult
from wardhouse.session import map_concurrently
from wardhouse.sources.concept_map import read_concept_map
from wardhouse.sources.csv_export import CsvFiles
from wardhouse.sources.scratch import materialize, materialize_and_count, scratch_scope
from wardhouse.sources.store import Revision, Snapshot, Store
from wardhouse.sources.tables import Tables

PARTNER_SEPARATOR = ";"
_MERGED_EXPORTS = "merged_exports"
_OBSERVATION_PERIOD_TABLE = "observation_period"


def merge_partner_export(
    spark: SparkSession,
    export_folder: str,
    concept_map_path: str,
    warehouse_path: str,
    quarantine_path: str | None = None,
    separator: str = PARTNER_SEPARATOR,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> JobResult:
    """Run `merge_csv_files` on the files under ``export_folder``, using a CSV concept map."""
    concept_map = read_concept_map(spark, concept_map_path)
    with scratch_scope(spark):
        files = CsvFiles.from_folder(spark, export_folder, RAW_TABLES, separator)
        return merge_csv_files(
            files, concept_map, warehouse_path, quarantine_path, vocabularies
        )


def merge_csv_files(
    files: CsvFiles,
    concept_map: DataFrame,
    warehouse_path: str,
    quarantine_path: str | None = None,
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY,
) -> JobResult:
    """Merge an export's valid records, check constraints, and report on each CDM table.

    Invalid records are written with their rejection reason to ``quarantine_path``, as one table per
    export. They contain direct identifiers, so the quarantine must stay outside the warehouse; it
    defaults to a sibling folder.
    """
    spark = concept_map.sparkSession
    before = after = Store(spark, warehouse_path).open("warehouse")
    if CONCEPT_MAP_TABLE not in before:
        raise MissingInputError(
            f"The warehouse at {warehouse_path} has not been mapped. Remap it first."
        )
    quarantine = Store(
        spark, quarantine_path or f"{before.store.root}-quarantine"
    ).amend()
    changed_period_count = 0
    with scratch_scope(spark):
        parsed = read_raw_tables(files)
        raw_tables = map_concurrently(
            spark, lambda name: materialize(parsed[name]), RAW_TABLES
        )
        export_id = f"export_{_compute_fingerprint(raw_tables)}"
        if export_id not in before.notes.get(_MERGED_EXPORTS, []):
            validated = _validate_tables(raw_tables, before)
            accepted = {
                t: validated[t].filter(F.isnull("reason")).drop("reason")
                for t in validated
            }
            revision = before.amend()
            changed_period_count = _append_accepted_records(
                revision, accepted, concept_map, vocabularies
            )
            revision.save(CONSTRAINT_RESULTS, constraint_suite(revision.tables))
            quarantine.save(
                export_id,
                _build_quarantine_records(
                    files, validated, accepted, revision.tables["person"]
                ),
            )
            quarantine.commit()
            after = revision.commit(
                **{_MERGED_EXPORTS: [*before.notes.get(_MERGED_EXPORTS, []), export_id]}
            )
    failed_constraints = after[CONSTRAINT_RESULTS].filter(F.col("failures") > 0)
    findings = {"Failed constraints": failed_constraints}
    if export_id in quarantine.tables:
        findings["Quarantined"] = (
            quarantine.tables[export_id].groupBy("table_name", "reason").count()
        )
    report = _build_merge_report(
        before, after, changed_period_count, concept_map.count()
    )
    return JobResult(report, warehouse_path, failed_constraints.isEmpty(), findings)


def read_raw_tables(files: CsvFiles) -> dict[str, DataFrame]:
    """Read the six raw tables with all columns the merge requires, even if a table has no files."""
    found_columns = files.columns()
    required_columns = REQUIRED_COLUMNS | intake.RECORD_KEY_COLUMNS
    return {
        t: files.table(t, sorted({*required_columns[t], *found_columns.get(t, ())}))
        for t in RAW_TABLES
    }


def _compute_fingerprint(tables: Tables) -> str:
    """Return a content hash that is independent of row order and how rows are split into files."""
    hashes = union_all(
        df.select(F.xxhash64(F.lit(name), _as_json(df.columns)).alias("hash"))
        for name, df in tables.items()
    )
    summary = hashes.agg(F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))).first()
    return hashlib.sha256(" ".join(map(str, summary)).encode()).hexdigest()[:16]


def _as_json(columns: Iterable[str]) -> Column:
    return F.to_json(F.struct(*map(quoted, columns)))


def _validate_tables(raw_tables: Tables, snapshot: Snapshot) -> dict[str, DataFrame]:
    visit_ids = snapshot[VISIT_KEYS].select("visit_source_id")
    existing_ids = {
        "patients": snapshot["person"].select("person_source_value"),
        "encounters": visit_ids.union(snapshot[DROPPED_ENCOUNTERS]),
    }

    def validate_table(table: str) -> DataFrame:
        date_checked = intake.validate_dates(table, raw_tables[table])
        if table not in existing_ids:
            return date_checked
        return materialize(
            intake.validate_ids(table, date_checked, existing_ids[table])
        )

    return map_concurrently(snapshot.store.spark, validate_table, RAW_TABLES)


def _append_accepted_records(
    revision: Revision, raw: Tables, concept_map: DataFrame, vocabularies: Vocabularies
) -> int:
    """Append accepted records as CDM rows and return the number of extended observation periods."""
    existing = revision.tables
    spark = concept_map.sparkSession
    max_ids = map_concurrently(
        spark,
        lambda table: existing[table].agg(F.max(id_column(table))).first()[0] or 0,
        [table for table in CDM_TABLES if table != "death"],
    )
    new_persons = cdm.stage_persons(raw["patients"], max_ids["person"])
    revision.append("person", cdm.cdm_person(new_persons))
    persons = revision.tables["person"]
    visits = cdm.stage_visits(raw["encounters"], persons, max_ids["visit_occurrence"])
    revision.append(VISIT_KEYS, cdm.build_visit_keys(visits))
    # Scan the full visit keys table once and reuse the result for all five domains.
    sources = {
        domain.raw_table: raw[domain.raw_table] for domain in DOMAINS_BY_TABLE.values()
    }
    visit_keys = cdm.filter_referenced_visit_keys(
        revision.tables[VISIT_KEYS], sources.values()
    )
    visit_keys = materialize(visit_keys)

    def build_events(table: str) -> DataFrame:
        domain = DOMAINS_BY_TABLE[table]
        return cdm.build_cdm_events(
            domain, raw[domain.raw_table], persons, visit_keys, max_ids[table]
        )

    new_rows = {
        **remap_cdm(
            map_concurrently(spark, build_events, DOMAINS_BY_TABLE),
            concept_map,
            vocabularies,
        ),
        "death": cdm.cdm_death(new_persons),
        "visit_occurrence": cdm.cdm_visit_occurrence(visits),
        DROPPED_ENCOUNTERS: cdm.find_orphan_encounters(raw["encounters"], persons),
        LABELS_TABLE: build_label_dictionary(raw).subtract(existing[LABELS_TABLE]),
    }
    map_concurrently(
        spark, lambda table: revision.append(table, new_rows[table]), new_rows
    )
    periods, changed_count = materialize_and_count(
        intake.extend_observation_periods(
            existing[_OBSERVATION_PERIOD_TABLE],
            visits,
            max_ids[_OBSERVATION_PERIOD_TABLE],
        ),
        F.count_if("changed"),
    )
    revision.save(_OBSERVATION_PERIOD_TABLE, periods.drop("changed"))
    return changed_count


def _build_quarantine_records(
    files: CsvFiles, validated: Tables, accepted: Tables, persons: DataFrame
) -> DataFrame:
    """Return ``table_name, reason, record`` for malformed, invalid and dropped records."""

    def to_quarantine_rows(table: str, df: DataFrame) -> DataFrame:
        record = _as_json(df.drop("reason").columns).alias("record")
        return df.select(F.lit(table).alias("table_name"), "reason", record)

    with_all_patients = {
        **accepted,
        "patients": persons.select(F.col("person_source_value").alias("id")),
    }
    return union_all(
        [
            *[
                to_quarantine_rows(table, validated[table].dropna(subset="reason"))
                for table in RAW_TABLES
            ],
            *[
                to_quarantine_rows(table, get_dropped_rows(with_all_patients, table))
                for table in PATIENT_TABLES
            ],
            files.rejected().withColumn("reason", F.lit("field_count")),
        ]
    )


def _build_merge_report(
    before: Snapshot, after: Snapshot, changed_period_count: int, map_row_count: int
) -> DataFrame:
    counts_before = count_table_rows({table: before[table] for table in CDM_TABLES})
    changed_counts = create_literal_df(
        counts_before.sparkSession,
        [
            (table, changed_period_count if table == _OBSERVATION_PERIOD_TABLE else 0)
            for table in CDM_TABLES
        ],
        "table_name string, changed_count bigint",
    )
    return (
        cdm_overview(after)
        .join(counts_before.toDF("table_name", "earlier_count"), "table_name")
        .withColumn("added_count", F.col("row_count") - F.col("earlier_count"))
        .drop("earlier_count")
        .join(changed_counts, "table_name")
        .join(count_mapped_rows(after), "table_name", "left")
        .withColumn("map_row_count", F.lit(map_row_count).cast("long"))
    )
