"""Lazily loaded collections of named tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import MissingInputError
from wardhouse.sources.files import HadoopPath

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Thread-safe mapping that loads each table on first access and reuses it afterwards."""

    def __init__(
        self, names: Iterable[str], loader: Callable[[str], DataFrame], origin: str
    ):
        self._locks = {name: Lock() for name in names}
        self._make = loader
        self._made: dict[str, DataFrame] = {}
        self._origin = origin

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingInputError(f"There is no table '{name}' in {self._origin}.")
        with self._locks[name]:
            if name not in self._made:
                self._made[name] = self._make(name)
            return self._made[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        return self[name] if name in self else default


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or dataset, raising `MissingInputError` if it does not exist."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError(f"There is no table at {path}.")
    return spark.read.parquet(path)


def parquet_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to the ``<name>.parquet`` or ``raw_<name>.parquet`` paths in a folder."""
    folder_path = HadoopPath(spark, folder)
    if not folder_path.exists():
        raise MissingInputError(f"The folder {folder} does not exist.")
    return {
        name.removesuffix(".parquet").removeprefix(
            "raw_"
        ): f"{folder.rstrip('/')}/{name}"
        for name in folder_path.names()
        if name.endswith(".parquet")
    }


def parquet_tables(spark: SparkSession, folder: str) -> Tables:
    """Return a folder's Parquet files or datasets as lazy tables, named by `parquet_paths`."""
    paths = parquet_paths(spark, folder)
    return LazyTables(paths, lambda name: spark.read.parquet(paths[name]), folder)


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise `MissingInputError` if any required column is missing (case-insensitive)."""
    existing_columns = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in existing_columns]
    if missing:
        raise MissingInputError(
            f"The table '{table_name}' lacks the columns: {', '.join(missing)}."
        )


def optional_string_column(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null string column if the export does not include it."""
    has_column = name in (column.lower() for column in df.columns)
    return (F.col(name) if has_column else F.lit(None).cast("string")).alias(name)
