"""Order-preserving packing of documents into training sequences, using dynamic programming."""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError
from wardhouse.llm.batches import to_binary_array, split_batches, iter_rows
from wardhouse.llm.corpus import document_id, valid_utf8_text, text_or_empty, workspace
from wardhouse.llm.tokens.tokenizer import TOKEN_ID_DTYPE, Encoder, Tokenizer
from wardhouse.sources.scratch import materialize_and_count

MAX_LANES = 1 << 18

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_SENTENCE_END_PATTERN = re.compile(rb"[.!?][\"')\]]*\Z")
_UNSPACED_TERMINATORS = tuple(end.encode() for end in "\n。！？")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and penalties for cutting a document.

    Penalties are measured in padding tokens, and cuts between documents are free. A sentence longer
    than ``long_sentence`` or the window may also be cut mid-sentence, every ``fragment`` tokens.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    fragment_penalty: int = 48
    long_sentence: int = 64
    fragment: int = 16

    def __post_init__(self) -> None:
        if min(self.window, self.long_sentence, self.fragment) < 1:
            raise InvalidInputError(
                "Windows, sentences and fragments have at least one token."
            )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    packing: PackingConfig = PackingConfig(),
    run_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    The columns are ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. ``ids`` holds
    the piece's tokens as little-endian 32-bit integers. The piece begins at ``start`` within the
    document's ``doc_tokens`` tokens, and at ``offset`` within its sequence. Sorted by sequence and
    offset, the pieces reproduce all documents ordered by ``doc_id`` and then text, null ids first.
    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.

    Documents are range-partitioned by id into lanes, which are packed in parallel. Within a lane,
    each run of about ``run_bytes`` of text is cut at minimum cost, with one run in memory at a
    time. Sequence ids are increasing but have gaps between lanes. The result is independent of the
    input partitioning.
    """
    lane_boundaries = documents.sparkSession.sparkContext.broadcast(
        _sample_lane_boundaries(documents, run_bytes)
    )

    def assign_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_ids = batch["doc_id"].fill_null(-(2**63)).to_numpy()
            lanes = np.searchsorted(lane_boundaries.value, doc_ids, side="right")
            yield batch.append_column("lane", pa.array(lanes, pa.int64()))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, rows in groupby(iter_rows(batches), itemgetter("lane")):
            next_sequence_id = lane << 32
            for run in _split_into_runs(rows, run_bytes):
                pieces = _pack_run(run, tokenizer.encoder(), packing, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    # Distribute lanes round-robin, since hash partitioning would cause heavy skew across tasks.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, len(lane_boundaries.value) + 1)
    return (
        documents.select(document_id(), valid_utf8_text().cast("binary").alias("text"))
        .mapInArrow(assign_lanes, "doc_id long, text binary, lane long")
        .repartitionById(num_partitions, F.col("lane").cast("int"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into ``sequence_id, length, ids`` rows.

    ``ids`` is padded to the window length with the end-of-document token, unless ``length`` is a
    power of two, in which case the sequence can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = F.lit(np.array(packing.end_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad("ids", packing.window * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences.withColumn(
        "ids", F.when(F.bit_count("length") == 1, F.col("ids")).otherwise(padded)
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts from 0 to the last position that minimise padding plus penalties.

    ``positions`` must be ascending. If ``cost`` is the minimum cost of reaching a cut, a window
    from ``i`` to ``j`` gives ``cost[j] + j = (cost[i] + i) + window + penalty[j]``. The best ``i``
    is therefore a sliding-window minimum, which a monotonic queue finds in amortised constant time.
    """
    queue = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        best_score, predecessors[position] = queue[0]
        score = best_score + window + penalty
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _sample_lane_boundaries(documents: DataFrame, lane_bytes: int) -> np.ndarray:
    """Sample fewer than `MAX_LANES` sorted ids, on average at least ``lane_bytes`` of text apart.

    Sampling is deterministic and weighted by size: each id's priority is its hash divided by the
    document size, and the ids with the lowest values become lane boundaries.
    """
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    with workspace(documents.sparkSession):
        sizes, total_bytes = materialize_and_count(
            documents.select(document_id(), size).dropna(), F.sum("size")
        )
        num_lanes = min(math.ceil((total_bytes or 0) / lane_bytes), MAX_LANES)
        if num_lanes < 2:
            return np.empty(0, np.int64)
        priority = (F.xxhash64("doc_id") / 2.0**64 + 0.5) / F.col("size")
        sampled_rows = (
            sizes.filter(priority < 2 * num_lanes / total_bytes)
            .orderBy(priority, "doc_id")
            .take(num_lanes - 1)
        )
    return np.unique(np.array([row.doc_id for row in sampled_rows], np.int64))


def _split_into_runs(rows: Iterable[dict], run_bytes: int) -> Iterator[list[dict]]:
    run, size = [], 0
    for row in rows:
        run.append(row)
        size += len(row["text"]) + TOKEN_ID_DTYPE.itemsize
        if size >= run_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run


def _pack_run(
    rows: list[dict], encoder: Encoder, packing: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(
        pa.array([row["text"] for row in rows], pa.large_binary())
    )
    ids = np.insert(ids, offsets[1:], packing.end_id)
    offsets = offsets + np.arange(len(offsets))
    positions, penalties = _find_candidate_cuts(
        _find_sentence_ends(ids, encoder), offsets, packing
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.window)
    )
    piece_offsets = np.union1d(cuts, offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": pa.array([row["doc_id"] for row in rows], pa.int64()).take(
                doc_indices
            ),
            "start": starts - offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets * TOKEN_ID_DTYPE.itemsize),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


@cache
def _build_punctuation_masks(encoder: Encoder) -> np.ndarray:
    """Build three boolean masks indexed by token id.

    They mark tokens that end a sentence when followed by a space, tokens that start with a space,
    and tokens that always end a sentence.
    """
    return np.array(
        [
            [bool(_SENTENCE_END_PATTERN.search(token)) for token in encoder.pieces],
            [token[:1] == b" " for token in encoder.pieces],
            [token.endswith(_UNSPACED_TERMINATORS) for token in encoder.pieces],
        ]
    )


def _find_sentence_ends(ids: np.ndarray, encoder: Encoder) -> np.ndarray:
    has_terminator, starts_with_space, always_ends = (
        mask.take(ids, mode="clip") for mask in _build_punctuation_masks(encoder)
    )
    return (
        np.flatnonzero(has_terminator[:-1] & starts_with_space[1:] | always_ends[:-1])
        + 1
    )


def _find_candidate_cuts(
    sentence_ends: np.ndarray, document_offsets: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions after 0, at most one window apart, and their penalties."""
    penalties = np.full(document_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[document_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(packing.long_sentence, packing.window)
    )
    step = min(packing.fragment, packing.window)
    for start, end in zip(
        boundaries[long_sentences].tolist(), boundaries[long_sentences + 1].tolist()
    ):
        penalties[start + step : end : step] = packing.fragment_penalty
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]
