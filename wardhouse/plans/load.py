"""Load a CSV export into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.relational import sum_by_key, union_all
from wardhouse.plans.outcome import JobResult
from wardhouse.sources.csv_export import CsvFiles
from wardhouse.sources.scratch import scratch_scope
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Tables

REJECTED_RECORDS_TABLE = "rejected_records"
# Empty files with no header row produce an empty schema, which Parquet cannot store.
_PLACEHOLDER_COLUMNS = ["unnamed"]


def load_raw_export(
    spark: SparkSession, export_folder: str, raw_layer_path: str, separator: str = ","
) -> JobResult:
    """Replace the raw layer with tables loaded from the CSV files under ``export_folder``."""
    with scratch_scope(spark):
        files = CsvFiles.from_folder(spark, export_folder, separator=separator)
        return load_csv_files(files, raw_layer_path)


def load_csv_files(files: CsvFiles, raw_layer_path: str) -> JobResult:
    """Write each table found in ``files`` with string columns, plus a table of rejected records.

    Tables from previous loads are not carried over to the new version.
    """
    tables = {
        name: files.table(name, columns or _PLACEHOLDER_COLUMNS)
        for name, columns in files.columns().items()
    }
    revision = Store(files.listing.sparkSession, raw_layer_path).replace()
    revision.write_all({**tables, REJECTED_RECORDS_TABLE: files.rejected()})
    return JobResult(
        build_load_manifest(revision.commit(), files.listing), revision.path
    )


def build_load_manifest(tables: Tables, file_listing: DataFrame) -> DataFrame:
    """Count files, stored rows, rejected records and non-null values, per table and in total."""

    def get_row_metrics(name: str) -> DataFrame:
        non_null_count = F.size(F.array_compact(F.array("*")))
        counts = tables[name].select(F.lit(name), F.lit(1), non_null_count)
        return counts.toDF("table_name", "row_count", "value_count")

    metrics = union_all(
        [
            file_listing.selectExpr(
                "table_name",
                "1 AS file_count",
                "0 AS row_count",
                "0 AS rejected_count",
                "0 AS value_count",
            ),
            tables[REJECTED_RECORDS_TABLE].selectExpr(
                "table_name", "1 AS rejected_count"
            ),
            *[
                get_row_metrics(name)
                for name in tables
                if name != REJECTED_RECORDS_TABLE
            ],
        ]
    )
    return sum_by_key(metrics, "table_name", overall="total")
