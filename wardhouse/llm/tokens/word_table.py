"""BPE encoding via a lookup table of the corpus's distinct words, and join-based decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.parsing import quoted
from wardhouse.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_strings,
    split_batches,
)
from wardhouse.llm.corpus import document_id, valid_utf8_text, text_or_empty, workspace
from wardhouse.llm.tokens.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from wardhouse.operators.relational import create_literal_df
from wardhouse.sources.scratch import materialize, scratch_path

# A word ends before a space or newline not preceded by whitespace, and before a period or comma
# preceded by a letter. No token spans such a boundary, so a word's ids do not depend on context.
# Words are stored without their leading space, or with a marker prefix if they have none.
_SPACED_WORD_START = r"(?U)(?<!\s) "
_UNSPACED_WORD_START = r"(?sU)[.,\n](?<=\p{L}.|\S\n)"
_ZERO = "\0"
_ESCAPED_ZERO = "\0\1"
_UNSPACED = "\0\0"
MAX_FREQUENT_WORD_BYTES = 32

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_KEYS_PER_ROW = 8


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, frequent_words: int = 500_000
) -> DataFrame:
    """Tokenize each document into ``doc_id, ids, id_bytes``; null or empty text yields no ids.

    ``id_bytes`` holds the same ids as little-endian 32-bit integers, the format trainers read.

    Each distinct word is encoded once. Up to ``frequent_words`` short words are resolved with a
    broadcast join, which keeps skewed keys out of the shuffle. The remaining words leave a
    placeholder in their document, are resolved with a shuffle join, and replace the placeholders
    in position order. The result does not depend on ``frequent_words``.
    """
    spark = documents.sparkSession
    packing = np.dtype("<u2" if len(tokenizer.encoder().pieces) < 0xFFFF else "<u4")
    placeholder = F.lit(b"\xff" * packing.itemsize)
    split_docs = documents.select(
        document_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        _split_words(valid_utf8_text(), tokenizer.encoder().pieces).alias("words"),
    )
    words = split_docs.select(
        *_DOCUMENT_KEY_COLUMNS, F.posexplode_outer("words").alias("position", "word")
    )
    frequent_path = scratch_path(spark, "words")
    with workspace(spark) as rare_path:
        word_table = materialize(_build_word_table(words, tokenizer, packing))
        frequent_df = materialize(
            _select_frequent_words(word_table, frequent_words), path=frequent_path
        )
        rare_words = words.join(F.broadcast(frequent_df), "word", "left_anti").join(
            word_table, "word"
        )
        rare_df = materialize(
            _collect_rare_ids(rare_words, placeholder), path=rare_path
        ).alias("rare")

    join_condition = [
        F.col(f"head.{name}").eqNullSafe(F.col(f"rare.{name}"))
        for name in _DOCUMENT_KEY_COLUMNS
    ]
    return (
        _lookup_and_concat(split_docs, "words", frequent_df, missing=placeholder)
        .join(rare_df, join_condition, "left")
        .select("head.doc_id", "bytes", "rare_ids")
        .mapInArrow(
            partial(_fill_placeholders, packing=packing),
            "doc_id long, ids array<int>, id_bytes binary",
        )
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, without a shuffle.

    The ids are broadcast-joined to the vocabulary. Special tokens decode to their literal text.
    Null and unknown ids are skipped, a null or empty array yields an empty string, and invalid
    UTF-8 becomes the replacement character. An existing ``text`` column is overwritten.
    """
    pieces = enumerate(tokenizer.encoder().pieces)
    vocabulary = materialize(
        create_literal_df(encoded.sparkSession, pieces, "id int, piece binary")
    )
    return _lookup_and_concat(
        encoded.drop("text"), "ids", vocabulary, missing=F.lit(b"")
    ).select("head.*", F.make_valid_utf8(F.col("bytes").cast("string")).alias("text"))


def _split_words(text: Column, pieces: list[bytes]) -> Column:
    """Split text into words, only at boundaries that no vocabulary piece can span.

    Splitting on a literal character is much faster than on a regex. The text is therefore split on
    every space, even within whitespace runs, unless a piece could merge one of its spaces with the
    preceding byte.
    """

    def split_on(source: Column, separator: str) -> Column:
        marked = F.regexp_replace(source, _UNSPACED_WORD_START, f" {_UNSPACED}$0")
        return F.split(F.concat(F.lit(_UNSPACED), marked), separator)

    space_bigrams = {
        bytes(pair)
        for piece in pieces
        for pair in pairwise(piece)
        if pair[1] == ord(" ")
    }
    has_bigram = [
        F.contains(text.cast("binary"), F.lit(bigram))
        for bigram in sorted(space_bigrams)
    ]
    needs_regex = reduce(or_, has_bigram, text.contains(_ZERO))
    escaped = F.replace(text, F.lit(_ZERO), F.lit(_ESCAPED_ZERO))
    return F.when(needs_regex, split_on(escaped, _SPACED_WORD_START)).otherwise(
        split_on(text, " ")
    )


def _restore_word(word: Column) -> Column:
    """Restore the original text of a word produced by `_split_words`."""
    unmarked = F.substr(word, F.lit(len(_UNSPACED) + 1))
    escaped = F.when(word.startswith(_UNSPACED), unmarked).otherwise(
        F.concat(F.lit(" "), word)
    )
    return F.replace(escaped, F.lit(_ESCAPED_ZERO), F.lit(_ZERO))


def _build_word_table(
    words: DataFrame, tokenizer: Tokenizer, packing: np.dtype
) -> DataFrame:
    """Count and encode each distinct word, returning ``word, count, ids``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for chunk in split_batches(batches):
            ids, offsets = encoder.encode(chunk["text"])
            encoder.cache.forget(1)
            packed = to_binary_array(ids.astype(packing), offsets * packing.itemsize)
            yield chunk.drop_columns("text").append_column("ids", packed)

    word_counts = (
        words.groupBy("word").count().withColumn("text", _restore_word(F.col("word")))
    )
    return word_counts.mapInArrow(encode_batches, "word string, count long, ids binary")


def _select_frequent_words(word_table: DataFrame, limit: int) -> DataFrame:
    """Return ``word, ids`` for short words in the top frequency buckets that fit in ``limit``."""
    short_words = word_table.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    short_words = short_words.withColumn("level", F.floor(8 * F.log2("count")))
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    levels = [
        level for (level, _), total in zip(histogram, running_totals) if total <= limit
    ]
    return short_words.filter(F.col("level") >= min(levels, default=2**31)).select(
        "word", "ids"
    )


def _collect_rare_ids(words: DataFrame, placeholder: Column) -> DataFrame:
    """Build each document's ``rare_ids``: placeholder-terminated word ids in position order."""
    terminated_ids = F.struct("position", F.concat("ids", placeholder).alias("ids"))
    sorted_ids = F.sort_array(F.collect_set(terminated_ids))["ids"]
    # concat_ws only accepts strings, but the binary/string round trip preserves arbitrary bytes.
    concatenated = F.concat_ws("", sorted_ids.cast("array<string>")).cast("binary")
    return words.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(concatenated.alias("rare_ids"))


def _fill_placeholders(
    batches: Iterator[pa.RecordBatch], packing: np.dtype
) -> Iterator[pa.RecordBatch]:
    placeholder = np.iinfo(packing).max
    for chunk in split_batches(batches, "bytes"):
        partial_ids, offsets = flatten_strings(chunk["bytes"])
        partial_ids = partial_ids.view(packing)
        rare_ids = flatten_strings(chunk["rare_ids"].fill_null(b""))[0].view(packing)
        repeats = np.ones(len(partial_ids), np.int32)
        repeats[partial_ids == placeholder] = (
            np.diff(np.flatnonzero(rare_ids == placeholder), prepend=-1) - 1
        )
        ids = np.repeat(partial_ids, repeats).astype(np.int32)
        ids[ids == placeholder] = rare_ids[rare_ids != placeholder]
        doc_offsets = np.concatenate(([0], repeats.cumsum()))[
            offsets // packing.itemsize
        ]
        id_lists = pa.ListArray.from_arrays(pa.array(doc_offsets, pa.int32()), ids)
        packed = to_binary_array(
            ids.astype(TOKEN_ID_DTYPE), doc_offsets * TOKEN_ID_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": id_lists, "id_bytes": packed}
        )


def _lookup_and_concat(
    df: DataFrame, keys_col: str, lookup_df: DataFrame, missing: Column
) -> DataFrame:
    """Look up each element of ``keys_col`` in a bounded key-to-bytes table and concatenate them.

    Returns the other columns as the struct ``head``, and the result as ``bytes``. Broadcast joins
    keep exploded rows contiguous and in order, so they can be recombined without a shuffle. Per-row
    overhead far exceeds the cost of a lookup, so each row carries several keys, with one join each.
    """
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(keys_col) - 1, F.lit(0)), F.lit(_KEYS_PER_ROW)
    )
    slots = range(_KEYS_PER_ROW)
    exploded = (
        df.select(
            F.struct(*map(quoted, df.drop(keys_col).columns)).alias("head"), keys_col
        )
        .withColumn("start", F.explode_outer(starts))
        .select(
            F.when(F.col("start") == 0, F.col("head")).alias("head"),
            *[
                F.get(keys_col, F.col("start") + slot).alias(f"key_{slot}")
                for slot in slots
            ],
        )
    )
    for slot in slots:
        slot_lookup = F.broadcast(lookup_df.toDF(f"key_{slot}", f"bytes_{slot}"))
        exploded = exploded.join(slot_lookup, f"key_{slot}", "left")
    slot_values = [
        F.coalesce(
            f"bytes_{slot}", F.when(F.isnull(f"key_{slot}"), b"").otherwise(missing)
        )
        for slot in slots
    ]
    joined = exploded.select("head", F.concat(*slot_values).alias("bytes"))
    return joined.mapInArrow(_concatenate_runs, joined.schema.toNullable())


def _concatenate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(num_rows: int, run_offsets: list[int]) -> pa.RecordBatch:
        runs = to_binary_array(np.frombuffer(buffer, np.uint8), np.array(run_offsets))
        return pa.record_batch(
            {"head": pa.concat_arrays(heads)[:num_rows], "bytes": runs}
        )

    heads, starts, buffer = [], [], bytearray()
    for batch in batches:
        values, offsets = flatten_strings(batch["bytes"])
        head_indices = pc.indices_nonzero(batch["head"].is_valid())
        heads.append(batch["head"].take(head_indices))
        starts += (offsets[head_indices.to_numpy()] + len(buffer)).tolist()
        buffer += values.data
        if starts[-1] >= CHUNK_BYTES or len(starts) > 10_000:
            yield build_batch(len(starts) - 1, starts)
            heads, starts, buffer = (
                [pa.concat_arrays(heads)[-1:]],
                [0],
                buffer[starts[-1] :],
            )
    if starts:
        yield build_batch(len(starts), [*starts, len(buffer)])
