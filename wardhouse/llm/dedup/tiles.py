"""Near-duplicate verification within tiles: candidate sets small enough for a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError
from wardhouse.llm.batches import iter_rows
from wardhouse.llm.dedup.hyperminhash import NUM_BUCKETS, SketchBatch, extract_shingles

_TILE_KEY_COLUMNS = ("leader", "first_block", "second_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent`` percent. A pair is verified only if its sketches agree on a band of ``band_width``
    registers and its estimate is at most ``deviations`` standard deviations below the threshold.
    With the defaults, the false negative rate is about one in a million exactly at the threshold,
    and one in 10^13 at 85 percent. Lower thresholds need narrower bands.
    """

    percent: int = 75
    shingle_words: int = 5
    band_width: int = 5
    deviations: float = 5.5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise InvalidInputError(
                "A similarity needs 1 to 100 percent, and shingles of some words."
            )
        if not 0 < self.band_width <= NUM_BUCKETS:
            raise InvalidInputError(f"A band has 1 to {NUM_BUCKETS} registers.")


def find_verified_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``source, target`` edges with the same connectivity as all matches within the tiles.

    A tile consists of the rows sharing ``leader, first_block, second_block``. Each row has its own
    ``block``, the ``root`` node it is already known to be connected to, ``registers``,
    ``n_shingles`` and ``text``. A tile yields fewer edges than it has rows.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(iter_rows(batches), itemgetter(*_TILE_KEY_COLUMNS)):
            edges += _find_spanning_edges(list(rows), similarity)
            if len(edges) >= 10_000:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    tile_rows = tiles.select(
        *_TILE_KEY_COLUMNS, "block", "root", "registers", "n_shingles", "text"
    )
    leader_first = F.col("root") != F.col("leader")
    # Verification is CPU-heavy per byte, so fix the partition count to stop AQE coalescing by size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = tile_rows.repartition(
        num_partitions, *_TILE_KEY_COLUMNS
    ).sortWithinPartitions(*_TILE_KEY_COLUMNS, "block", leader_first)
    return sorted_rows.mapInArrow(verify_tiles, "source long, target long")


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"source": endpoints[:, 0], "target": endpoints[:, 1]})


def _find_spanning_edges(
    rows: list[dict], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Compare a tile's two blocks, or its only block with itself, skipping already connected pairs."""
    sketches = SketchBatch(
        [row["registers"] for row in rows], [row["n_shingles"] for row in rows]
    )
    get_shingles = cache(
        lambda index: extract_shingles(rows[index]["text"], similarity.shingle_words)
    )
    initial_roots = np.array([row["root"] for row in rows])
    roots = initial_roots.copy()
    first_block_size = sum(row["block"] == row["first_block"] for row in rows)
    is_single_block = rows[0]["first_block"] == rows[0]["second_block"]
    for query in range(first_block_size):
        candidates = (
            np.arange(query)
            if is_single_block
            else np.arange(first_block_size, len(rows))
        )
        for candidate in _rank_candidates(
            sketches, query, candidates[roots[candidates] != roots[query]], similarity
        ):
            if roots[candidate] != roots[query] and _meets_jaccard_threshold(
                get_shingles(query), get_shingles(candidate), similarity
            ):
                min_root, max_root = sorted((roots[query], roots[candidate]))
                roots[roots == max_root] = min_root
    root_changed = roots != initial_roots
    return list(
        set(zip(initial_roots[root_changed].tolist(), roots[root_changed].tolist()))
    )


def _rank_candidates(
    sketches: SketchBatch,
    query: int,
    candidates: np.ndarray,
    similarity: SimilarityConfig,
) -> list[int]:
    """Return the candidates that pass the band and estimate filters, most similar first."""
    if not len(candidates):
        return []
    candidates = candidates[
        sketches.share_band(query, candidates, similarity.band_width)
    ]
    estimates, bucket_counts = sketches.jaccard(query, candidates)
    threshold = similarity.percent / 100
    std_dev = np.sqrt(threshold * (1 - threshold) / bucket_counts)
    may_match = (
        estimates >= threshold - similarity.deviations * std_dev - 1 / bucket_counts
    )
    return candidates[may_match][np.argsort(-estimates[may_match])].tolist()


def _meets_jaccard_threshold(
    left: set[bytes], right: set[bytes], similarity: SimilarityConfig
) -> bool:
    intersection_size = len(left & right)
    return 100 * intersection_size >= similarity.percent * (
        len(left) + len(right) - intersection_size
    )
