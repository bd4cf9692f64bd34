"""Exact deduplication with skew-safe aggregation, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.corpus import (
    ASCII_WHITESPACE,
    row_key,
    salted_join,
    text_or_empty,
    join_documents,
    workspace,
)
from wardhouse.sources.scratch import materialize_and_count

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lower-case hex. This is the default digest."""
    return F.sha2(content, 256)


def exact_duplicates(
    documents: DataFrame, salts: int = 256, digest: DigestFunction = sha256
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, digest`` for every row.

    Texts are compared with ASCII whitespace removed, so null, empty and whitespace-only texts form
    one group. The row with the longest original text is kept, with ties broken by the smallest id
    (nulls last). Repeats of that row count towards ``group_size`` and are all marked ``kept``,
    since they are indistinguishable; `drop_exact_duplicates` returns only one of them.

    The ``digest`` is used only for partitioning, so hash collisions never merge different texts.
    """
    rows = _normalise_documents(documents, digest)
    groups, collision_count = _aggregate_duplicates(rows, salts)
    row_content = F.col("content") if collision_count else F.lit(None).cast("string")
    members = rows.select(
        "doc_id", "length", "digest", row_content.alias("own_content")
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("length") == F.col("keep_length")
    )
    return (
        salted_join(members, groups, "digest", "doc_id")
        .filter(F.col("content").isNull() | (F.col("content") == F.col("own_content")))
        .select(
            "doc_id", "keep_id", "group_size", is_representative.alias("kept"), "digest"
        )
    )


def drop_exact_duplicates(documents: DataFrame, salts: int = 256) -> DataFrame:
    """Return one representative row per `exact_duplicates` group, with all its columns."""
    groups, _ = _aggregate_duplicates(_normalise_documents(documents, sha256), salts)
    return join_documents(groups.select("row_key"), documents).select("document.*")


def _normalise_documents(documents: DataFrame, digest: DigestFunction) -> DataFrame:
    content = text_or_empty()
    for char in ASCII_WHITESPACE:
        content = F.replace(content, F.lit(char))
    return documents.select(
        "doc_id",
        row_key(),
        F.length(text_or_empty()).alias("length"),
        content.alias("content"),
    ).withColumn("digest", digest(F.col("content")))


def _aggregate_duplicates(rows: DataFrame, salts: int) -> tuple[DataFrame, int]:
    """Materialize one representative per distinct content, and count contents with a digest collision.

    Aggregation runs in three stages, each grouping by digest and full content. Each task has one
    salt, so its partial aggregate emits one row per content. These rows are merged per salt and
    then globally. However many duplicates a text has, no task receives more than ``tasks / salts``
    or ``salts`` of them. The content itself is stored only when its digest collides.
    """
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "row_key",
    )
    salt_representatives = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("group_size"))
    )
    representatives = (
        salt_representatives.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = representatives.select(
        "digest",
        F.when(has_collision, F.col("content")).alias("content"),
        F.col("winner.doc_id").alias("keep_id"),
        (-F.col("winner.shortness")).alias("keep_length"),
        "winner.row_key",
        "group_size",
    )
    with workspace(rows.sparkSession) as result_path:
        return materialize_and_count(groups, F.count("content"), result_path)
