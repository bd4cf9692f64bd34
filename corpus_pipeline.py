"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input schema. Null, empty and very short texts are dropped in the first stage and
duplicate rows in the second; run standalone, each stage handles edge cases as its operator does.
Other columns pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.corpus import workspace
from wardhouse.llm.dedup.exact import drop_exact_duplicates
from wardhouse.llm.dedup.near import drop_near_duplicates
from wardhouse.llm.privacy.secrets import REDACTED, redact_secrets
from wardhouse.llm.quality.filtering import drop_low_quality, learn_quality_rules
from wardhouse.llm.queries import load_default_tokenizer, read_table
from wardhouse.llm.tokens.packing import pack_documents
from wardhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by rules learned from the labels table."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk with its token ids."""
    return pack_documents(docs, load_default_tokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage is materialized in the shared scratch directory. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir)
    with workspace(spark) as packed_path:
        for _, stage in STAGES:
            with workspace(spark) as intermediate_path:
                path = packed_path if stage is pack else intermediate_path
                docs = materialize(stage(spark, docs, sf_dir), path=path)
    return docs
