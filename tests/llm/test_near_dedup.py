import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    generate_text,
    split_words,
)
from wardhouse.errors import InvalidInputError
from wardhouse.llm import queries
from wardhouse.llm.dedup.hyperminhash import SketchBatch, hash_shingles, sketch
from wardhouse.llm.dedup.near import drop_near_duplicates, find_near_duplicates
from wardhouse.llm.dedup.tiles import SimilarityConfig


def shingle_set(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_components(rows):
    """Compute connected components by brute force, comparing every pair that shares a shingle."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    labels, inverted_index = list(range(len(rows))), defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j in {
            candidate for shingle in shingles for candidate in inverted_index[shingle]
        }:
            overlap = len(shingles & shingle_sets[j])
            if 100 * overlap >= 75 * (len(shingles) + len(shingle_sets[j]) - overlap):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def crowded_rows():
    base = generate_text(1, 150)
    shared_prefix = generate_text(2, 60)
    edited_base = replace_random_words(base, 0, 6)
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 6) for seed in range(1, 160)),
        *(replace_random_words(edited_base, -seed, 1) for seed in range(1000, 1040)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, 5 + seed)}"
            for seed in range(40)
        ),
        *(make_numbered_words(10 * step, 10 * step + 104) for step in range(30)),
        *[generate_text(3, 20)] * 300,
    ]
    return [(1000 + 7919 * i % 1009, text) for i, text in enumerate(texts)]


def test_handles_edge_case_rows_and_pairs_at_threshold(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (20, make_numbered_words(0, 104)),
        (21, make_numbered_words(0, 79)),
        (22, make_numbered_words(26, 104)),
    ]
    actual = find_near_duplicates(corpus(rows)).collect()
    assert to_multiset(actual) == to_multiset(expected_components(rows))
    assert {(21, 75, 20, False), (22, 74, 22, True), (5, 1, 4, False)} <= set(
        map(tuple, actual)
    )


def test_splitting_skewed_buckets_into_small_blocks_preserves_components(corpus):
    rows = crowded_rows()
    actual = find_near_duplicates(corpus(rows), block_weight=4000).collect()
    assert to_multiset(actual) == to_multiset(expected_components(rows))


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    actual = queries.near_dedup(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(expected_components(sample_rows))


def test_keeps_one_full_row_per_component(corpus):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (None, text),
        (5, None),
        (6, ""),
    ]
    deduped_df = drop_near_duplicates(corpus(rows))
    assert deduped_df.columns == corpus(rows).columns
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [(3, text), (5, None), (6, "")]
    )


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicates(corpus([])).collect() == []


@pytest.mark.parametrize("size", [7, 70, 700, 7000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimate(size):
    estimates = []
    for trial in range(60):
        starts = (10**6 * trial, 10**6 * trial + size // 7)
        shingle_hashes = [
            hash_shingles(make_numbered_words(start, start + size).encode(), 1)
            for start in starts
        ]
        sketches = SketchBatch(list(map(sketch, shingle_hashes)), [size, size])
        assert sketches.share_band(
            0, np.array([1]), SimilarityConfig().band_width
        ).all()
        estimates.append(sketches.jaccard(0, np.array([1]))[0][0])
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)


def test_jaccard_estimate_corrects_for_register_collisions():
    registers = sketch(hash_shingles(make_numbered_words(0, 50_000).encode(), 1))
    (estimate,), (n_filled,) = SketchBatch([registers] * 2, [50_000] * 2).jaccard(
        0, np.array([1])
    )
    assert n_filled == 256
    assert 1 - estimate == pytest.approx(0.17 / 1024, rel=0.1)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(InvalidInputError):
        SimilarityConfig(percent=0)
