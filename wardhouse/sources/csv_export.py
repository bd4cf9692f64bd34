"""Read the CSV files of an export (RFC 4180), keeping every field as a raw string.

Spark's CSV reader is unsuitable for these files. It applies the first file's column order to all
files, cannot distinguish a short record from empty trailing fields, and reads each file in a single
task when ``multiLine`` is enabled. This module instead reads the files as lines of text, which
Spark can split across tasks, and uses `csv_lines` to reassemble multi-line records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError, MissingInputError
from wardhouse.operators.relational import create_literal_df, union_all
from wardhouse.sources import csv_lines
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.scratch import materialize

# The tables of a patient-record export. Each is stored in files named <table>.csv.
EXPORT_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "observations",
    "procedures",
    "immunizations",
    "allergies",
    "careplans",
    "devices",
    "imaging_studies",
    "supplies",
    "organizations",
    "providers",
    "payers",
    "payer_transitions",
    "claims",
    "claims_transactions",
)
MAX_COLUMNS = 10_000

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FILE_PREFIX_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"


def _table_name_from_path(tables: Sequence[str], parts_too: bool) -> Column:
    """Derive the table name from ``file_path``, or null if it matches none of ``tables``."""
    name = F.substring_index("file_path", "/", -1)
    if parts_too:
        folder = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
        name = F.when(name.startswith("part-"), folder).otherwise(name)
    return F.when(
        name.isin([f"{table}.csv" for table in tables]), F.substring_index(name, ".", 1)
    )


def _strip_line_endings(records_df: DataFrame) -> DataFrame:
    """Strip the carriage return left by CRLF line endings and drop blank records."""
    record = F.col("record")
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records_df.filter(~record.isin("", "\r")).withColumn("record", stripped)


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator in '"\r\n':
        raise InvalidInputError(f"{separator!r} cannot separate CSV fields.")
    return rf"\x{{{ord(separator):x}}}"


def _fields(separator: str) -> Column:
    """Split ``record`` into an array of unquoted fields."""
    record = F.col("record")
    sep_pattern = _escape_separator(separator)
    field_pattern = rf"{sep_pattern}({_QUOTED_FIELD_PATTERN}(?={sep_pattern}|\z)|[^{sep_pattern}]*+)"
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(field_pattern), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    plain_fields = F.split(
        record, separator if separator.isalnum() else "\\" + separator
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def _deduplicate_column_names(names: Column) -> Column:
    """Make header names unique by appending the position to empty or duplicate names."""
    return F.transform(
        names,
        lambda name, index: F.when(
            (name != "") & (F.array_position(names, name) == index + 1), name
        ).otherwise(F.concat_ws("_", name, index + 1)),
    )


class CsvFiles:
    """A set of CSV files, each with its own header. Columns are matched by lowercase name."""

    def __init__(
        self,
        listing_df: DataFrame,
        headers_df: DataFrame,
        records_df: DataFrame,
        separator: str,
        records_by_table: Mapping[str, DataFrame] | None = None,
    ):
        """Parse and materialize the file headers.

        ``listing_df`` holds each file's ``table_name``; ``headers_df`` and ``records_df`` also have
        ``file_path, line, record``. ``records_by_table`` maps each table to the subset of
        ``records_df`` that scans only that table's files.
        """
        self.listing = listing_df
        self._records = records_df
        self._own_records = records_by_table or {}
        self._separator = separator
        self._headers = materialize(
            _strip_line_endings(headers_df)
            .withColumn(
                "names", F.transform(_fields(separator), lambda name: F.lower(name))
            )
            .select(
                "table_name",
                "file_path",
                "line",
                _deduplicate_column_names(F.col("names")),
            )
            .toDF("table_name", "file_path", "header_line", "names")
        )

    @classmethod
    def from_contents(
        cls,
        files_df: DataFrame,
        tables: Sequence[str] = EXPORT_TABLES,
        separator: str = ",",
    ) -> CsvFiles:
        """Parse ``file_path, content`` rows, ignoring files that belong to none of ``tables``."""
        contents_df = files_df.select(
            _table_name_from_path(tables, parts_too=False).alias("table_name"),
            "file_path",
            F.regexp_replace("content", _FILE_PREFIX_PATTERN, "").alias("text"),
        ).dropna(subset="table_name")
        keys = ["table_name", "file_path"]
        record_pattern = rf'(?:[^"\n]++|(?<![^{_escape_separator(separator)}\n]){_QUOTED_FIELD_PATTERN}|")++'
        header = F.regexp_extract("text", record_pattern, 0).alias("record")
        records = F.posexplode(
            F.regexp_extract_all("text", F.lit(record_pattern), 0)
        ).alias("line", "record")
        headers_df = contents_df.select(*keys, F.lit(0).alias("line"), header)
        return cls(
            contents_df.select("table_name"),
            headers_df,
            contents_df.select(*keys, records),
            separator,
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] | None = EXPORT_TABLES,
        separator: str = ",",
    ) -> CsvFiles:
        """Read the tables' files recursively. ``<table>.csv`` may be a folder of part files.

        If ``tables`` is None, all files are read as a single table named ``csv``.
        """
        if not HadoopPath(spark, folder).exists():
            raise MissingInputError(f"There is no CSV export at {folder}.")
        table_name = (
            F.lit("csv")
            if tables is None
            else _table_name_from_path(tables, parts_too=True)
        )
        text_df = csv_lines.read_text(spark, folder).withColumn(
            "table_name", table_name
        )
        listing_df = create_literal_df(
            spark, zip(text_df.inputFiles()), "file_path string"
        )
        listing_df = listing_df.select(table_name.alias("table_name")).dropna()
        lines_by_table = {
            name: csv_lines.flag_lines(
                text_df.filter(table_name == name), _escape_separator(separator)
            )
            for (name,) in listing_df.distinct().collect() or [("",)]
        }
        blocks_df = materialize(
            csv_lines.summarise_blocks(union_all(lines_by_table.values()))
        )
        headers_df = blocks_df.groupBy("table_name", "file_path").agg(
            F.min("first").alias("first"), F.bool_or("has_breaks").alias("has_breaks")
        )
        multiline_tables = (
            headers_df.filter("has_breaks")
            .groupBy("table_name")
            .agg(F.bool_or("first.opens"))
        )
        multiline_tables = dict(multiline_tables.collect())
        records_by_table = {
            name: (
                csv_lines.assemble_records(
                    lines_df, blocks_df.filter(F.col("table_name") == name)
                )
                if name in multiline_tables
                else lines_df.select("file_path", "line", "record")
            ).withColumn("table_name", F.lit(name))
            for name, lines_df in lines_by_table.items()
        }
        headers_df = headers_df.select(
            "table_name", "file_path", "first.line", "first.record"
        )
        if any(multiline_tables.values()):
            headers_df = union_all(records_by_table.values()).join(
                headers_df, ["file_path", "line"], "left_semi"
            )
        return cls(
            listing_df,
            headers_df,
            union_all(records_by_table.values()),
            separator,
            records_by_table,
        )

    def columns(self) -> dict[str, list[str]]:
        """Return the column names, in header order, of each table with at least one file."""
        column_rows = (
            self._headers.select(
                "table_name", F.posexplode("names").alias("place", "name")
            )
            .unionByName(self.listing.select("table_name"), allowMissingColumns=True)
            .groupBy("table_name", "name")
            .agg(F.avg("place").alias("place"))
            .orderBy("table_name", "place", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(column_rows) > MAX_COLUMNS:
            raise InvalidInputError(
                f"The files name over {MAX_COLUMNS} columns. Do they lack headers?"
            )
        return {
            table: [
                row.name
                for row in column_rows
                if row.table_name == table and row.name is not None
            ]
            for table in dict.fromkeys(row.table_name for row in column_rows)
        }

    def _body(
        self, records_df: DataFrame, headers_df: DataFrame, fitting: bool
    ) -> DataFrame:
        matches_header = F.size("fields") == F.size("names")
        parsed_df = _strip_line_endings(records_df).withColumn(
            "fields", _fields(self._separator)
        )
        return parsed_df.join(headers_df, ["table_name", "file_path"]).filter(
            (F.col("line") != F.col("header_line"))
            & (matches_header if fitting else ~matches_header)
        )

    def table(
        self, name: str, columns: Sequence[str], with_path: bool = False
    ) -> DataFrame:
        """Return a table's valid records. Empty fields and columns missing from a file are null."""
        requested_columns = F.lit([column.lower() for column in columns])
        field_indexes = F.transform(
            requested_columns, lambda column: F.array_position("names", column) - 1
        )
        headers_df = self._headers.filter(F.col("table_name") == name).withColumn(
            "places", field_indexes.cast("array<int>")
        )
        value_columns = [
            F.expr(f"nullif(get(fields, places[{index}]), '')").alias(column)
            for index, column in enumerate(columns)
        ]
        valid_df = self._body(
            self._own_records.get(name, self._records), headers_df, fitting=True
        )
        return valid_df.select(*["file_path"] * with_path, *value_columns)

    def rejected(self) -> DataFrame:
        """Return ``table_name, file_path, record`` where the field count differs from the header's."""
        malformed_df = self._body(self._records, self._headers, fitting=False)
        return malformed_df.select("table_name", "file_path", "record")


def read_raw_csv(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a CSV file, or all files in a folder, into a DataFrame of string columns."""
    csv_files = CsvFiles.from_folder(spark, path, None, separator)
    columns = csv_files.columns().get("csv")
    if not columns:
        raise InvalidInputError(f"There is no CSV header in {path}.")
    return csv_files.table("csv", columns)
