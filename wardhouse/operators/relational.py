"""Union, join and aggregation helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.functions.counting import total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys so that AQE can always apply its skew join optimisation.

    AQE splits a skewed partition only if the join has its own shuffles. If ``lookup_df`` was
    aggregated by the join key, or the result is aggregated by it next, Spark would reuse the
    partitioning and leave the hot key in one task. Also joining on the key's hash prevents this.
    """
    keys = [on] if isinstance(on, str) else on
    # Equal values of different types hash differently, so cast to the left side's key types.
    cast_keys = [F.col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes]
    left = df.withColumn("_key_hash", F.xxhash64(*keys))
    right = lookup_df.withColumn("_key_hash", F.xxhash64(*cast_keys))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by key with an explicit partition count so that AQE cannot coalesce.

    AQE coalesces by shuffle size, which underestimates rows that expand many times over in a task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def sum_by_key(
    df: DataFrame,
    key: str,
    required_keys: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Group by ``key`` and sum all other columns.

    Keys in ``required_keys`` appear in the output even if they have no input rows. So does
    ``overall``, which labels the grand total row; a rollup would omit that row for empty input.
    """
    value_cols = [name for name in df.columns if name != key]
    if overall is not None:
        df = df.withColumn(key, F.explode(F.array(key, F.lit(overall))))
        required_keys = [*required_keys, overall]
    placeholder_df = create_literal_df(
        df.sparkSession, zip(required_keys), f"{key} string"
    )
    return (
        union_all([df, placeholder_df])
        .groupBy(key)
        .agg(*[total(c).alias(c) for c in value_cols])
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], overall: str | None = None
) -> DataFrame:
    """Return ``table_name, row_count`` for each table, including empty tables."""
    tagged_rows = union_all(
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("row_count"))
        for name, df in tables.items()
    )
    return sum_by_key(tagged_rows, "table_name", list(tables), overall)
