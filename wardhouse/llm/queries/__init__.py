"""Predefined corpus queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` contains ``documents.parquet`` and, for the quality rules, ``labels.parquet``. Each
query applies one operator to all documents and reports on its output. For testing, a DuckDB
``.sql`` file of the same name reproduces as much of the result as SQL can express.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import MissingInputError
from wardhouse.llm.corpus import text_or_empty
from wardhouse.llm.dedup.exact import exact_duplicates
from wardhouse.llm.dedup.near import find_near_duplicates
from wardhouse.llm.licences.classifier import (
    UNKNOWN,
    scan_licences,
    train_licence_model,
)
from wardhouse.llm.privacy.surrogates import replace_personal_data
from wardhouse.llm.quality.filtering import learn_quality_rules, evaluate_quality
from wardhouse.llm.sharding import shard_documents
from wardhouse.llm.tokens.counting import count_tokens, build_token_count_table
from wardhouse.llm.tokens.packing import pack_documents
from wardhouse.llm.tokens.tokenizer import Tokenizer
from wardhouse.llm.tokens.word_table import decode_documents, encode_documents
from wardhouse.sources.tables import read_parquet

NUM_SHARDS = 16
TOKEN_LIMIT = 512
SURROGATE_KEY_SETTING = "spark.wardhouse.surrogates.secret"
# This key is public, so anyone can check guesses against its surrogates. Set your own for a release.
DEV_SURROGATE_KEY = "for trial runs only"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return Tokenizer(spark, f"{tokenizer_dir.rstrip('/')}/byte_bpe_50k.json")


def load_sql(name: str) -> str:
    """Return the named DuckDB query, which reads from a ``documents`` view."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, using the key in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEV_SURROGATE_KEY)
    return replace_personal_data(read_table(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        _format_spans(F.col("replacements")).alias("spans"),
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families (or ``unknown``) and findings as JSON."""
    documents = read_table(spark, data_dir)
    families = F.nullif(F.array_join("licences", ","), F.lit(""))
    return scan_licences(documents, train_licence_model(documents)).select(
        "doc_id",
        F.coalesce(families, F.lit(UNKNOWN)).alias("licences"),
        F.size("findings").cast("long").alias("n_findings"),
        F.to_json("findings").alias("findings"),
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, by language, source and length."""
    sharded = shard_documents(
        read_table(spark, data_dir),
        dimensions=["lang", "source", F.log1p("n_chars")],
        shards=NUM_SHARDS,
        carry=["doc_id", F.crc32(text_or_empty()).alias("text_crc32")],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learned rule rejecting it."""
    documents = read_table(spark, data_dir)
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(spark)
    encoded = encode_documents(read_table(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_documents(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the one to keep."""
    return exact_duplicates(read_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(read_table(spark, data_dir), load_default_tokenizer(spark))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    documents = read_table(spark, data_dir)
    tokenizer = load_default_tokenizer(spark)
    counts = count_tokens(
        documents, tokenizer, build_token_count_table(documents, tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
