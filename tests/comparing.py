"""Helpers for comparing Spark results against DuckDB SQL and inspecting query plans."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from wardhouse.queries.statements import get_typed_tables_cte

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_typed_tables(data_dir: str, select_sql: str) -> list[tuple]:
    """Run a SELECT against the shared typed-table CTEs and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"{get_typed_tables_cte()} {select_sql}").fetchall()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
        if isinstance(value, list | dict):
            return 1, json.dumps(value, sort_keys=True, default=str)
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    dtypes: list[tuple], rows: list, sql: str, data_dir: str
) -> None:
    """Assert that a collected result has the same schema and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types
        ]
        assert dtypes == list(zip(relation.columns, spark_types))
        expected = relation.fetchall()

    def parse_resource_json(row: tuple) -> tuple:
        fields = zip(dtypes, row)
        return tuple(
            json.loads(value) if name == "resource" else value
            for (name, _), value in fields
        )

    assert_same_rows(map(parse_resource_json, rows), map(parse_resource_json, expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` would print it."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block, from any thread."""
    plans, original_write = [], ClassicDataFrame.write

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    with patch.object(ClassicDataFrame, "write", property(capture_plan)):
        yield plans
