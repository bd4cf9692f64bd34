"""Reassemble CSV records from files that Spark reads as lines, in blocks (splits) of any size.

Only a quote at the start of a field opens a quoted field, so two flags fully describe a line's
effect on the quote state: whether it ends inside quotes when it starts outside (``opens``), and
when it starts inside (``stays``). One lightweight pass aggregates the flags per block to find each
block's initial state. Each task then concatenates its own lines, and only records that span a block
boundary are shuffled.

A quote that is never closed, or not within `MAX_RECORD_CHARS`, is treated as unmatched: the lines
after it remain separate records, to be loaded or rejected individually.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.sources.scratch import materialize
from wardhouse.workers import distribute_package

MAX_RECORD_CHARS = 64 << 20

_BLOCK_KEYS = ["file_path", "block"]
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "block": pa.int64(),
        "line": pa.int64(),
        "record": pa.string(),
        "begins": pa.bool_(),
        "ends": pa.bool_(),
    }
)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder into one ``file_path, block, record`` row per line."""
    # Pin the splits: by default they depend on the executor count, which may change between passes.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_BLOCK_KEYS, "record")


def flag_lines(text: DataFrame, sep_pattern: str) -> DataFrame:
    """Add the ``opens`` and ``stays`` flags, and a ``line`` ID that increases within each block.

    ``sep_pattern`` is the regex-escaped field separator.
    """
    record = F.col("record")
    open_field_pattern = r'"(?:[^"]++|"")*+'
    unclosed_pattern = rf'\A(?:(?:{open_field_pattern}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+{open_field_pattern}\z'
    return text.withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "opens": record.contains('"') & record.rlike(unclosed_pattern),
            "stays": ~record.contains('"')
            | F.concat(F.lit('"'), record).rlike(unclosed_pattern),
        }
    )


def summarise_blocks(lines_df: DataFrame) -> DataFrame:
    """Return the ``first`` non-blank line and start and end quote state per table and block.

    A line with equal flags sets the state regardless of its previous value. A line with only
    ``opens`` set toggles it.
    """
    opens, stays = F.col("opens"), F.col("stays")
    has_text = ~F.col("record").isin("", "\r")
    blocks_df = lines_df.groupBy("table_name", *_BLOCK_KEYS).agg(
        F.min(F.when(has_text, F.struct("block", "line", "record", "opens"))).alias(
            "first"
        ),
        F.max(F.when(opens == stays, F.struct("line", "opens"))).alias("setter"),
        F.collect_list(F.when(opens & ~stays, F.col("line"))).alias("flippers"),
        F.bool_or(opens).alias("has_breaks"),
    )
    toggle_count = F.size(
        F.filter("flippers", lambda line: line > F.coalesce("setter.line", F.lit(-1)))
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    state_offset = F.col("setter.opens").cast("int") + toggle_count - F.col("all_flips")
    last_state_offset = F.last(state_offset, ignorenulls=True).over(file_window)
    quote_state = F.coalesce(last_state_offset, F.lit(0)) + F.col("all_flips")
    return (
        blocks_df.withColumn("all_flips", F.sum(toggle_count).over(file_window))
        .withColumn("ends_inside", quote_state % 2 != 0)
        .withColumn("begins_inside", F.lag("ends_inside", 1, False).over(file_window))
        .select(
            "table_name",
            *_BLOCK_KEYS,
            "first",
            "has_breaks",
            "begins_inside",
            "ends_inside",
        )
    )


def assemble_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return ``file_path, line, record`` for complete records, each keyed by its first line.

    Blocks with a boundary inside a record are collected to the driver. Their number is bounded by
    the number of splits Spark has already planned.
    """
    boundary_blocks = blocks_df.where(F.col("begins_inside") | F.col("ends_inside"))
    boundary_blocks = boundary_blocks.select(_block_id(), "begins_inside").collect()
    is_continuation = _block_id().isin(
        [block_id for block_id, begins_inside in boundary_blocks if begins_inside]
    )
    flagged_df = lines_df.select(
        *_BLOCK_KEYS,
        is_continuation.alias("continued"),
        "line",
        "record",
        "opens",
        "stays",
    )
    is_complete = F.col("begins") & F.col("ends")
    distribute_package(lines_df.sparkSession)
    records_df = flagged_df.mapInArrow(
        _assemble_within_blocks, from_arrow_schema(_RECORD_SCHEMA)
    )
    records_df = records_df.where(is_complete).select("file_path", "line", "record")
    if not boundary_blocks:
        return records_df
    boundary_df = flagged_df.where(
        _block_id().isin([block_id for block_id, _ in boundary_blocks])
    )
    parts_df = boundary_df.mapInArrow(
        _assemble_within_blocks, from_arrow_schema(_RECORD_SCHEMA)
    ).where(~is_complete)
    return records_df.union(materialize(_assemble_across_blocks(parts_df)))


def _block_id() -> Column:
    return F.concat_ws("#", *_BLOCK_KEYS)


def _assemble_within_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lines = (
        line
        for batch in batches
        for line in zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
        )
    )
    records = (
        (path, block, *record)
        for (path, block, is_continuation), block_lines in groupby(
            lines, lambda line: line[:3]
        )
        for record in _iter_block_records(
            (line[3:] for line in block_lines), is_continuation
        )
    )
    while batch_rows := list(islice(records, 10_000)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_RECORD_SCHEMA)


def _iter_block_records(
    lines: Iterable[tuple], is_continuation: bool
) -> Iterator[tuple]:
    """Yield ``line, record, begins, ends`` per complete record and per line of a partial record."""
    buffer, buffered_chars, in_quotes = [], 0, is_continuation
    for line_id, text, opens, stays in lines:
        in_quotes = stays if in_quotes else opens
        if is_continuation:
            yield line_id, text, False, not in_quotes
            is_continuation = in_quotes
            continue
        buffer.append((line_id, text))
        buffered_chars += len(text) + 1
        if buffered_chars > MAX_RECORD_CHARS:
            yield from ((*line, True, True) for line in buffer)
            buffer = []
        elif not in_quotes:
            yield buffer[0][0], "\n".join(text for _, text in buffer), True, True
        if not in_quotes:
            buffer, buffered_chars = [], 0
    yield from ((*line, index == 0, False) for index, line in enumerate(buffer))


def _assemble_across_blocks(parts: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_path").orderBy("block", "line")
    record_window = Window.partitionBy("file_path", "record_no")
    begins = F.col("begins").cast("int")
    ends = F.col("ends").cast("int")
    is_valid = (F.sum(begins + ends).over(record_window) == 2) & (
        F.sum(F.length("record") + 1).over(record_window) <= MAX_RECORD_CHARS
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("block", "line", "record")))
    return (
        parts.withColumn("record_no", F.sum(begins + ends).over(file_window) - ends)
        .withColumn("stray_line", F.when(~is_valid, F.col("line")))
        .groupBy("file_path", "record_no", "stray_line")
        .agg(
            sorted_parts[0]["line"].alias("line"),
            F.array_join(sorted_parts["record"], "\n").alias("record"),
        )
        .select("file_path", "line", "record")
    )
