"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.relational import lookup
from wardhouse.sources.scratch import materialize_and_count

_PERCENTILE_ACCURACY = 10_000
_PERCENTILE_MARGIN = 3 / _PERCENTILE_ACCURACY


def grouped_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``n``, the exact ``median`` and any extra aggregates per group of non-null values.

    Spark's ``median`` holds all distinct values of a group in one task's memory. Instead, a
    quantile sketch first bounds each group's median, which is exact if the bounds are equal.
    Otherwise a second pass counts the values below the lower bound and sorts only the few in range.
    """
    keys = list(keys)
    bounds = F.percentile_approx(
        value_col,
        [0.5 - _PERCENTILE_MARGIN, 0.5 + _PERCENTILE_MARGIN],
        _PERCENTILE_ACCURACY,
    )
    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]
    is_unresolved = lower_bound < upper_bound
    group_stats, unresolved_count = materialize_and_count(
        df.groupBy(*keys).agg(
            F.count("*").alias("n"), bounds.alias("_bracket"), *aggregates
        ),
        F.count_if(is_unresolved),
    )
    if unresolved_count == 0:
        return group_stats.withColumn("median", lower_bound).drop("_bracket")

    # Collapse all values below the lower bound into a single null bucket, which sorts first.
    value_counts = (
        lookup(df.select(*keys, value_col), group_stats.filter(is_unresolved), keys)
        .filter(F.col(value_col) <= upper_bound)
        .groupBy(
            *keys,
            "n",
            F.when(F.col(value_col) >= lower_bound, F.col(value_col)).alias("_inside"),
        )
        .count()
        .withColumn(
            "_rank", F.sum("count").over(Window.partitionBy(*keys).orderBy("_inside"))
        )
    )
    lower_median = F.min(F.when(F.col("_rank") * 2 >= F.col("n"), F.col("_inside")))
    upper_median = F.min(F.when(F.col("_rank") * 2 > F.col("n"), F.col("_inside")))
    medians = value_counts.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )
    return (
        group_stats.join(medians, keys, "left")
        .withColumn("median", F.coalesce("median", lower_bound))
        .drop("_bracket")
    )
