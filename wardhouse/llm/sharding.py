"""Shard a corpus with a k-d tree over its metadata.

Shards have roughly equal byte size and each covers a compact bounding box in the metadata space,
so a reader filtering on language, source or length range only needs to open a few of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardhouse.errors import InvalidInputError
from wardhouse.llm.corpus import salted_join, text_or_empty, workspace
from wardhouse.operators.numbering import assign_ordered_ids
from wardhouse.operators.relational import create_literal_df
from wardhouse.sources.scratch import IterationCheckpointer, materialize

# The sort key for a dimension is packed into one long: the coordinate, then a text hash, then a
# row hash that is only set within oversized groups of duplicate texts.
_COORDINATE_BITS = 18
_TEXT_BITS = 24
_ROW_BITS = 20
_TIE_BITS = _TEXT_BITS + _ROW_BITS
_HISTOGRAM_BINS = 4096


class _MedianSearch(NamedTuple):
    """The key range containing a node's median, and the byte offset of the median from ``low``."""

    shard: int
    dimension: int
    low: int
    high: int
    wanted: int


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row to a shard, returning the ``carry`` columns, ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one, so null and empty texts have size 1. Nodes
    are split along their widest dimension at the exact size-weighted median until each leaf holds
    about ``target_bytes``. If ``shards`` is given, the target is the corpus size divided by
    ``shards``. A node with an odd number of leaves is split proportionally. ``slot`` is the
    zero-based position within the shard, ordered by ``doc_id`` with nulls last. Some shards may be
    empty if there are too few rows or one row is very large.

    Numeric dimensions are min-max scaled, with null, NaN and infinities mapped to the minimum.
    Other dimensions are hashed, which keeps equal values together. Ties are broken by a text hash.
    Duplicate texts take the coordinates of their first occurrence and share a shard, unless their
    total size exceeds both the largest document and the ``tolerance`` fraction of a shard. Result
    columns replace any ``carry`` columns of the same name.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise InvalidInputError(
            "Sharding needs a dimension, and a positive size or number of shards."
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    with workspace(documents.sparkSession) as result_path:
        measured = materialize(
            _measure_documents(documents, dict(zip(axes, dimensions)), carry)
        )
        stats = measured.agg(
            F.max("size").alias("largest"), *_extent_aggregates(axes)
        ).first()
        total_bytes = stats["bytes"] or 0
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))
        max_group_bytes = max(stats["largest"] or 0, tolerance * total_bytes / shards)
        sharded = _partition_kd_tree(
            _to_grid_points(measured, axes, stats, max_group_bytes),
            axes,
            shards,
            total_bytes,
        )
        return materialize(_assign_slots(sharded), path=result_path)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shard_documents` output to a new directory, one Parquet file per shard, in slot order."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _measure_documents(
    documents: DataFrame,
    dimensions: dict[str, Column | str],
    carry: Sequence[Column | str],
) -> DataFrame:
    def to_numeric(dimension: Column | str) -> Column:
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(documents.select(column).schema[0].dataType, NumericType):
            return F.xxhash64(column).cast("double")
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))

    return documents.select(
        F.struct(*carry).alias("carried"),
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.monotonically_increasing_id().alias("row_number"),
        *[to_numeric(dimension).alias(axis) for axis, dimension in dimensions.items()],
    )


def _extent_aggregates(axes: list[str]) -> list[Column]:
    return [
        F.sum("size").alias("bytes"),
        F.array(*map(F.min, axes)).alias("lows"),
        F.array(*map(F.max, axes)).alias("highs"),
    ]


def _to_grid_points(
    measured: DataFrame, axes: list[str], stats: Row, max_group_bytes: float
) -> DataFrame:
    """Quantise rows to an integer grid and add a ``tie`` column to order equal coordinates."""
    text_groups = materialize(
        measured.groupBy("text_hash").agg(
            F.min(F.struct("doc_id", *axes)).alias("first"),
            F.max("doc_id").alias("last_id"),
            (F.sum("size") > max_group_bytes).alias("oversized"),
            F.count("*").alias("group_size"),
        )
    )

    def quantise(axis: str, low: float | None, high: float | None) -> Column:
        scaled = (
            F.lit(0) if low == high else (F.col("first")[axis] - low) / (high - low)
        )
        return F.coalesce(
            F.floor(scaled * (2**_COORDINATE_BITS - 1)), F.lit(0)
        ).alias(axis)

    use_row_number = (
        F.col("first.doc_id").eqNullSafe(F.col("last_id")) | F.col("doc_id").isNull()
    )
    row_hash = F.xxhash64(
        F.when(use_row_number, F.col("row_number")).otherwise(F.col("doc_id"))
    )
    row_bits = F.when(
        F.col("oversized"), F.pmod(row_hash, F.lit(2**_ROW_BITS))
    ).otherwise(0)
    tiebreaker = F.pmod("text_hash", F.lit(2**_TEXT_BITS)) * 2**_ROW_BITS + row_bits
    return salted_join(measured, text_groups, "text_hash", "row_number").select(
        "carried",
        "doc_id",
        "size",
        tiebreaker.alias("tie"),
        F.lit(0).alias("shard"),
        *map(quantise, axes, stats["lows"], stats["highs"]),
    )


def _split_key(axes: list[str]) -> Column:
    return F.array(*axes)[F.col("dimension")] * 2**_TIE_BITS + F.col("tie")


def _partition_kd_tree(
    points: DataFrame, axes: list[str], shards: int, total_bytes: int
) -> DataFrame:
    """Assign points to k-d tree leaves, splitting all nodes of a level at once.

    A node is identified by the first ``shard`` in its subtree. Only one row per node is collected
    or broadcast. Each split targets a byte offset in the whole corpus, so errors from earlier
    splits do not accumulate.
    """
    checkpointer = IterationCheckpointer()
    leaf_counts = {0: shards}
    while any(num_leaves > 1 for num_leaves in leaf_counts.values()):
        points, _ = checkpointer.advance(points, F.count("*"))
        searches, right_child, next_leaf_counts, bytes_before = [], {}, {}, 0
        for shard, node_bytes, lows, highs in sorted(
            points.groupBy("shard").agg(*_extent_aggregates(axes)).collect()
        ):
            num_leaves = leaf_counts[shard]
            next_leaf_counts[shard] = num_leaves - num_leaves // 2
            if num_leaves > 1:
                right_child[shard] = shard + next_leaf_counts[shard]
                next_leaf_counts[right_child[shard]] = num_leaves // 2
                widths = [high - low for low, high in zip(lows, highs)]
                split_axis = widths.index(max(widths))
                low, high = (
                    lows[split_axis] << _TIE_BITS,
                    ((highs[split_axis] + 1) << _TIE_BITS) - 1,
                )
                target_offset = (
                    total_bytes * right_child[shard] // shards - bytes_before
                )
                searches.append(
                    _MedianSearch(
                        shard,
                        split_axis,
                        low,
                        high,
                        min(max(target_offset, 0), node_bytes - 1),
                    )
                )
            bytes_before += node_bytes
        splits = create_literal_df(
            points.sparkSession,
            [
                (*split, right_child[split[0]])
                for split in _find_weighted_medians(points, axes, searches)
            ],
            "shard int, dimension int, cut long, right_child int",
        )
        child = F.when(
            _split_key(axes) >= F.col("cut"), F.col("right_child")
        ).otherwise(F.col("shard"))
        reassigned = points.join(F.broadcast(splits), "shard", "left").withColumn(
            "shard", child
        )
        points, leaf_counts = reassigned.select(points.columns), next_leaf_counts
    return points


def _find_weighted_medians(
    points: DataFrame, axes: list[str], searches: list[_MedianSearch]
) -> list[tuple[int, int, int]]:
    """Return the node, dimension and smallest key of the right child for each search.

    Each pass builds a histogram from partial sums and narrows the key range to the bin containing
    the median, until one key remains. This takes at most six passes and never shuffles the points.
    """
    splits = []
    bin_index = F.expr(f"(key - low) div ((high - low) div {_HISTOGRAM_BINS} + 1)")
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("bytes")
    while searches:
        search_ranges = create_literal_df(
            points.sparkSession,
            searches,
            "shard int, dimension int, low long, high long, wanted long",
        )
        median_bins = (
            points.join(F.broadcast(search_ranges), "shard")
            .withColumn("key", _split_key(axes))
            .filter(F.col("key").between(F.col("low"), F.col("high")))
            .groupBy("shard", "dimension", "wanted", bin_index.alias("bin"))
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("bytes"),
            )
            .withColumn("wanted", F.col("wanted") - bytes_before)
            .filter(F.col("wanted").between(0, F.col("bytes") - 1))
        )
        searches = []
        for *fields, bin_bytes in median_bins.select(
            *_MedianSearch._fields, "bytes"
        ).collect():
            search = _MedianSearch(*fields)
            if search.low < search.high:
                searches.append(search)
            else:
                splits.append(
                    (
                        search.shard,
                        search.dimension,
                        search.low + (2 * search.wanted > bin_bytes),
                    )
                )
    return splits


def _assign_slots(sharded: DataFrame) -> DataFrame:
    sort_columns = ["shard", "doc_id", "tie"]
    ranked = assign_ordered_ids(
        sharded.select(*sort_columns, "size", "carried"), sort_columns, "rank"
    )
    first_ranks = ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    carried_columns = [
        F.col("carried")[name].alias(name)
        for name in sharded.schema["carried"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    slot = (F.col("rank") - F.col("first_rank")).alias("slot")
    return ranked.join(F.broadcast(first_ranks), "shard").select(
        *carried_columns, "size", "shard", slot
    )
