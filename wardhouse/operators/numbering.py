"""Assign consecutive row ids without a single-partition window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.counting import total
from wardhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

# Groups above this size are too large for one task; up to _MAX_SKEWED_GROUPS get a parallel sort.
SKEW_THRESHOLD_ROWS = 1_000_000
_MAX_SKEWED_GROUPS = 4096
_GROUPS_PER_BLOCK = 1 << 16
_SORT_ROWS_PER_TASK = 500_000


def assign_ordered_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Prepend ``id_col`` with consecutive ids from ``after + 1`` in ``order_by`` order.

    Rows are range-partitioned, sorted and materialized with their position in the partition. An id
    is that position plus the sizes of the preceding partitions, so only one row per partition is
    collected. Materializing keeps the ids stable if an executor is lost later. The input partition
    id is the final sort key, which lets any number of identical rows span several partitions.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*[F.asc_nulls_last(column) for column in order_by], "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        ),
        compression=HIGH_COMPRESSION_CODEC,
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_id = after + 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_id - first_position
        next_id += row_count
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        F.col("_range")
    ]
    return sorted_df.select((F.col("_place") + offset).alias(id_col), *df.columns)


def assign_row_ids(
    df: DataFrame,
    groups: DataFrame,
    id_col: str,
    after: int = 0,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, ordered by group and then by the other columns.

    ``groups`` has three columns: the join key, an integer rank that orders the groups and replaces
    the key in the output, and the row count for that key. Rows with no matching group are dropped.

    The counts give each group's id offset up front. Joining the offsets also co-locates each
    group's rows, so they need no global sort or materialization. Only the largest skewed groups,
    with more than ``crowded_rows`` rows, use `assign_ordered_ids`, which spreads even identical
    rows across tasks. Both paths give the same ids, regardless of input order and partitioning.
    """
    key_col, rank_col, _ = groups.columns
    value_cols = [column for column in df.columns if column != key_col]
    is_skewed = F.col("_size") > crowded_rows
    groups = materialize(
        groups.toDF(key_col, rank_col, "_size"), compression=HIGH_COMPRESSION_CODEC
    )
    skewed_count, row_count = groups.agg(F.count_if(is_skewed), total("_size")).first()
    offsets = _with_row_offsets(groups, rank_col)
    # Use a shuffle hash join: a sort-merge join would sort all rows in addition to the window sort.
    hinted_offsets = offsets.hint("shuffle_hash")

    def add_ids(ranked_df: DataFrame) -> DataFrame:
        return ranked_df.select(
            (F.col("_before") + F.col("_nth") + after).alias(id_col),
            rank_col,
            *value_cols,
        )

    group_window = Window.partitionBy(key_col, rank_col).orderBy(
        *map(F.asc_nulls_last, value_cols)
    )

    def rank_within_groups(input_df: DataFrame) -> DataFrame:
        joined_df = _repartition_for_sort(input_df, key_col, row_count).join(
            hinted_offsets, key_col
        )
        return joined_df.withColumn("_nth", F.row_number().over(group_window))

    if not skewed_count:
        return add_ids(rank_within_groups(df))

    largest_groups = (
        groups.filter(is_skewed)
        .orderBy(F.desc("_size"), rank_col)
        .limit(_MAX_SKEWED_GROUPS)
    )
    preceding_skewed_rows = F.sum("_size").over(Window.orderBy(rank_col)) - F.col(
        "_size"
    )
    skewed_groups = offsets.join(largest_groups, key_col, "left_semi")
    skewed_groups = skewed_groups.withColumn(
        "_before", F.col("_before") - preceding_skewed_rows
    )
    skewed_groups = F.broadcast(materialize(skewed_groups))
    non_skewed_df = rank_within_groups(df.join(skewed_groups, key_col, "left_anti"))
    # Spark pushes the semi join below upstream joins, so only skewed rows are shuffled again.
    skewed_df = df.join(skewed_groups, key_col, "left_semi").join(
        skewed_groups, key_col
    )
    skewed_df = assign_ordered_ids(skewed_df, [rank_col, *value_cols], "_nth")
    return add_ids(non_skewed_df).union(add_ids(skewed_df))


def _repartition_for_sort(df: DataFrame, key_col: str, row_count: int) -> DataFrame:
    """Repartition large inputs by key so that each task can sort its partition in memory.

    Adaptive query execution sizes partitions by shuffle bytes; a sort needs about six times that.
    """
    num_partitions = -(-row_count // _SORT_ROWS_PER_TASK)
    is_small = num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    return df if is_small else df.repartition(num_partitions, key_col)


def _with_row_offsets(groups: DataFrame, rank_col: str) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``_size``, within and across rank blocks."""
    blocked_df = groups.withColumn(
        "_block", F.floor(F.col(rank_col) / _GROUPS_PER_BLOCK)
    )
    block_window = Window.partitionBy(F.isnull("_block")).orderBy("_block")
    block_offsets = (
        blocked_df.groupBy("_block")
        .agg(F.sum("_size").alias("_size"))
        .select(
            "_block",
            (F.sum("_size").over(block_window) - F.col("_size")).alias("_before"),
        )
    )
    local_offset = F.sum("_size").over(
        Window.partitionBy("_block").orderBy(rank_col)
    ) - F.col("_size")
    return blocked_df.join(block_offsets, "_block").withColumn(
        "_before", F.col("_before") + local_offset
    )
