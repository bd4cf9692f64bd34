"""Column expressions, joins and scratch storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.session import sql_settings
from wardhouse.sources.scratch import scratch_scope

# Characters treated as word separators.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_MAX_SKEWED_KEYS = 4096
_MAX_SALTS = 256
_ROWS_PER_SALT = 128


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a non-null key that distinguishes different texts even if their ids are equal or null."""
    return F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty())).alias("row_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body's lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so later filters and projections don't recompute it."""
    return F.inline_outer(F.array(struct))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Open a `scratch_scope` that deletes each step's shuffle files once its result is materialized."""
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with sql_settings(spark, cleanup_settings), scratch_scope(spark) as result_path:
        yield result_path


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join rows to their materialized group summary, salting skewed join keys.

    ``groups`` must hold each group's row count as ``group_size``. Rows of the 4,096 largest groups
    are distributed over up to 256 salts by hashing the ``salt_by`` column. Only the keys of those
    groups are broadcast, and no other group holds more than 1/4096 of the rows.
    """
    required_salts = F.least(
        F.ceil(F.col("group_size") / _ROWS_PER_SALT), F.lit(_MAX_SALTS)
    ).alias("_salts")
    large_groups = groups.filter(F.col("group_size") > _ROWS_PER_SALT)
    skewed_keys = (
        large_groups.orderBy(F.desc("group_size"), key)
        .limit(_MAX_SKEWED_KEYS)
        .select(key, required_salts)
    )
    skewed_keys = F.broadcast(
        skewed_keys.groupBy(key).agg(F.max("_salts").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(skewed_keys, key, "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_groups = groups.join(skewed_keys, key, "left").withColumn(
        "_salt", all_salts
    )
    return salted_rows.join(replicated_groups, [key, "_salt"]).drop("_salt", "_salts")


def join_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each row to its full ``document`` struct on `row_key`, deduplicating the documents."""
    keyed_documents = documents.select(row_key(), F.struct("*").alias("document"))
    return keyed_documents.dropDuplicates(["row_key"]).join(rows, "row_key")
