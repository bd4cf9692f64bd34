"""Map-side token counting using a broadcast lookup table, with per-worker caches as a fallback."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import split_batches
from wardhouse.llm.corpus import document_id, valid_utf8_text, text_or_empty
from wardhouse.llm.tokens.tokenizer import TOKEN_ID_DTYPE, Encoder, Tokenizer

MAX_KEY_BYTES = 15
_MERGE_FAN_IN = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = pa.schema({"values": pa.binary(), "counts": pa.int64()})


class TokenCountTable:
    """An open-addressing hash table from pre-tokens of up to `MAX_KEY_BYTES` bytes to token counts.

    Each 17-byte slot stores the full pre-token, its length and its count, so lookups are exact.
    The load factor is at most 0.5.
    """

    def __init__(self, pre_tokens: pa.Array, counts: np.ndarray):
        self._bits = max(1, (2 * len(pre_tokens) - 1).bit_length())
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._counts = np.zeros(1 << self._bits, np.uint8)
        keys = self._keys_of(pre_tokens)
        for key, slot, count in zip(keys, self._slots_of(keys).tolist(), counts):
            while self._counts[slot]:
                slot = (slot + 1) % len(self._counts)
            self._keys[slot], self._counts[slot] = key, count

    def lookup(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = self._keys_of(pre_tokens)
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._slots_of(keys)
        while len(pending):
            found = (self._keys[slots] == keys[pending]).all(axis=1)
            counts[pending[found]] = self._counts[slots[found]]
            collided = ~found & (self._counts[slots] > 0)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._counts)
        return counts

    @staticmethod
    def _keys_of(pre_tokens: pa.Array) -> np.ndarray:
        width = MAX_KEY_BYTES + 1
        padded = pre_tokens.to_numpy(zero_copy_only=False).astype(f"S{width}")
        keys = padded.view(np.uint8).reshape(-1, width)
        keys[:, -1] = np.minimum(pc.binary_length(pre_tokens).to_numpy(), width)
        return keys.view(np.uint64)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIER + keys[:, 1]
        return (
            (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER >> (64 - self._bits)
        ).astype(np.int64)


def build_token_count_table(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 1 << 16
) -> TokenCountTable:
    """Build a lookup table of the approximate top ``capacity`` pre-tokens by frequency.

    Each task aggregates its partition into one summary of that size, and the summaries are merged
    with a tree reduce, which avoids a shuffle by pre-token. The table only affects the speed of
    `count_tokens`, so it can be built once and reused for any corpus with the same tokenizer.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _COUNTS_SCHEMA.empty_table()
        for batch in split_batches(batches):
            pre_tokens, _ = tokenizer.encoder().split(batch["text"])
            counts = pa.Table.from_struct_array(pre_tokens.value_counts())
            fits_in_key = pc.less_equal(
                pc.binary_length(counts["values"]), MAX_KEY_BYTES
            )
            summary = _merge_top_counts(
                [summary, counts.filter(fits_in_key)], 2 * capacity
            )
        yield pa.record_batch(
            {"summary": [_serialise_table(_merge_top_counts([summary], capacity))]}
        )

    summaries = (
        documents.select(valid_utf8_text())
        .mapInArrow(summarise_partition, "summary binary")
        .rdd
    )
    merged = _COUNTS_SCHEMA.empty_table()
    if num_partitions := summaries.getNumPartitions():
        merged = summaries.map(
            lambda row: pa.ipc.open_stream(row.summary).read_all()
        ).treeReduce(
            lambda left, right: _merge_top_counts([left, right], capacity),
            depth=max(1, math.ceil(math.log(num_partitions, _MERGE_FAN_IN))),
        )
    pre_tokens = merged["values"].combine_chunks()
    return TokenCountTable(
        pre_tokens, _encoded_lengths(pre_tokens, tokenizer.encoder())
    )


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, count_table: TokenCountTable
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` with exact counts per row, in one pass with no shuffle.

    A null or empty text has zero bytes and zero tokens. A special token counts as one token.
    """
    broadcast_table = documents.sparkSession.sparkContext.broadcast(count_table)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_batches(batches):
            pre_tokens, text_offsets = encoder.split(batch["text"])
            dict_encoded = pre_tokens.dictionary_encode()
            counts = broadcast_table.value.lookup(dict_encoded.dictionary)
            misses = np.flatnonzero(counts == 0)
            counts[misses] = _encoded_lengths(
                dict_encoded.dictionary.take(misses), encoder
            )
            prefix_sums = np.concatenate(
                ([0], counts[dict_encoded.indices.to_numpy()].cumsum())
            )
            yield batch.set_column(
                2, "n_tokens", pa.array(np.diff(prefix_sums[text_offsets]))
            )

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = documents.select(document_id(), n_bytes, valid_utf8_text())
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")


def _encoded_lengths(pre_tokens: pa.Array, encoder: Encoder) -> np.ndarray:
    return (
        pc.binary_length(encoder.cache.ids_of(pre_tokens)).to_numpy()
        // TOKEN_ID_DTYPE.itemsize
    )


def _merge_top_counts(tables: list[pa.Table], capacity: int) -> pa.Table:
    """Sum ``counts`` by ``values`` across the tables and keep the ``capacity`` most frequent."""
    grouped = pa.concat_tables(tables).group_by("values", use_threads=False)
    sums = grouped.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
    if len(sums) > capacity:
        sums = sums.take(
            np.argpartition(-sums["counts_sum"].to_numpy(), capacity)[:capacity]
        )
    return sums.rename_columns(["values", "counts"])


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
