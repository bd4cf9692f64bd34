"""HyperMinHash sketches of word shingles.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

Shingle hashes are partitioned into 256 buckets by their first byte. Each bucket's 16-bit register
encodes its minimum hash as the number of leading zeros and the ten bits after the first set bit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

NUM_BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_LEADING_ZERO_LEVELS = 32
_DENSIFIED_FLAG = 1 << 15
_BUCKET_STARTS = np.arange(NUM_BUCKETS, dtype=np.uint64) << 56
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values


_RANDOM_HASHES = _mix_hashes(
    np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64) * _HASH_MULTIPLIER
).reshape(NUM_BUCKETS, -1)
_DENSIFICATION_RANKS = _RANDOM_HASHES.argsort().astype(np.uint8)
_DENSIFICATION_MULTIPLIERS = _RANDOM_HASHES.diagonal() | np.uint64(1)


def _split_words(text: bytes) -> list[bytes]:
    """Lower-case and tokenize the text. On bytes, only ASCII letters and whitespace are recognised."""
    return text.lower().split()


def extract_shingles(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of ``width`` words.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = _split_words(text)
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles (see `extract_shingles`)."""
    words = _split_words(text)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    width = min(width, len(words))
    num_shingles = len(words) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(_mix_hashes(hashes))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def sketch(hashes: np.ndarray) -> bytes:
    """Compute the sketch registers for a non-empty result of `hash_shingles`.

    Bands must not match just because their buckets are empty. Each empty bucket is therefore filled
    from the first non-empty bucket in its own fixed probe order (Shrivastava, "Optimal
    Densification", 2017), and is flagged as densified.
    """
    start_indices = np.searchsorted(hashes, _BUCKET_STARTS)
    is_filled = start_indices < np.concatenate((start_indices[1:], [len(hashes)]))
    min_hashes = hashes[start_indices[is_filled]]
    fraction, exponent = np.frexp(((min_hashes << 8) >> 11) | np.uint64(1))
    leading_zeros = np.minimum(53 - exponent, _LEADING_ZERO_LEVELS - 1)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.empty(NUM_BUCKETS, REGISTER_DTYPE)
    registers[is_filled] = leading_zeros << _MANTISSA_BITS | mantissa
    is_empty = ~is_filled
    source_hashes = min_hashes[
        _DENSIFICATION_RANKS[is_filled][:, is_empty].argmin(axis=0)
    ]
    registers[is_empty] = (
        source_hashes * _DENSIFICATION_MULTIPLIERS[is_empty]
    ) >> 49 | _DENSIFIED_FLAG
    return registers.tobytes()


class SketchBatch:
    """A batch of sketches and their set cardinalities, for vectorized one-to-many comparison."""

    def __init__(self, sketches: Sequence[bytes], cardinalities: Sequence[int]):
        self._registers = np.frombuffer(b"".join(sketches), REGISTER_DTYPE).reshape(
            -1, NUM_BUCKETS
        )
        bounds = 0.5 ** np.arange(_LEADING_ZERO_LEVELS + 1) / NUM_BUCKETS
        self._zero_count_chances = np.diff(
            np.exp(np.outer(cardinalities, np.log1p(-bounds)))
        )

    def share_band(
        self, query: int, candidates: np.ndarray, band_width: int
    ) -> np.ndarray:
        """Return a mask of the candidates that match the query on all registers of at least one band."""
        num_bands = NUM_BUCKETS // band_width
        matches = (self._registers[candidates] == self._registers[query])[
            :, : num_bands * band_width
        ]
        return (
            matches.reshape(len(candidates), num_bands, band_width)
            .all(axis=2)
            .any(axis=1)
        )

    def jaccard(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard estimates and the number of non-empty buckets each is based on.

        Different hashes can produce equal registers, so the expected number of collisions between
        unrelated sets of these cardinalities is subtracted from the matches.
        """
        query_registers = self._registers[query]
        candidate_registers = self._registers[candidates]
        match_counts = (
            (query_registers == candidate_registers)
            & (query_registers < _DENSIFIED_FLAG)
        ).sum(axis=1)
        filled_counts = (
            np.minimum(query_registers, candidate_registers) < _DENSIFIED_FLAG
        ).sum(axis=1)
        zero_count_match_probs = (
            self._zero_count_chances[candidates] @ self._zero_count_chances[query]
        )
        expected_collisions = NUM_BUCKETS * zero_count_match_probs / 2**_MANTISSA_BITS
        return (
            np.maximum(match_counts - expected_collisions, 0) / filled_counts,
            filled_counts,
        )
