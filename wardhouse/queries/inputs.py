"""Shared inputs and helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardhouse.model import RAW_TABLES
from wardhouse.plans.build import BUILT_TABLES, write_cdm
from wardhouse.plans.partner import PARTNER_SEPARATOR
from wardhouse.records import RawRecords
from wardhouse.sources.csv_export import CsvFiles
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import Store, open_tables
from wardhouse.sources.tables import Tables

# The search term that defines the study cohort, and the last year covered by the data.
STUDY_TERM = "diabetes"
STUDY_YEAR = 2024


def load_raw_records(spark: SparkSession, data_dir: str) -> RawRecords:
    """Load the raw patient records from a data directory."""
    return RawRecords(open_tables(spark, data_dir))


def load_partner_files(tables: Tables) -> CsvFiles:
    """Load the CSV files stored in the ``partner_export_files`` table."""
    return CsvFiles.from_contents(
        tables["partner_export_files"], RAW_TABLES, PARTNER_SEPARATOR
    )


def build_scratch_warehouse(
    spark: SparkSession, raw: Tables, table_names: Sequence[str] = BUILT_TABLES
) -> str:
    """Build a warehouse with the given tables in the scratch directory and return its path."""
    store = Store(spark, scratch_path(spark, "warehouse"))
    revision = store.replace()
    write_cdm(revision, raw, table_names)
    revision.commit()
    return store.root
