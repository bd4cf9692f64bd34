import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, generate_text
from wardhouse.llm import queries
from wardhouse.llm.tokens.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)


def ids_of(reference_tokenizer, text):
    return [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sort_and_check_pieces(chunks, window):
    """Sort chunks by sequence and offset, asserting they are contiguous from 0 and fit the window."""
    chunks = sorted(chunks, key=lambda c: (c.sequence_id, c.offset))
    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return chunks


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum(rng.choices(range(1, 8), k=11)).tolist()
    penalties = dict(zip(positions, rng.choices([0, 2, 15], k=11)))

    def compute_cost(cuts):
        lengths = np.diff(cuts)
        return (
            np.inf
            if max(lengths) > 10
            else sum(10 - lengths) + sum(map(penalties.get, cuts[1:]))
        )

    candidates = (
        inner_cuts
        for count in range(11)
        for inner_cuts in combinations(positions[:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_chunks_reconstruct_documents_in_order_for_any_partitioning(
    corpus, tokenizer, library
):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, 3 * n)) for n in range(60)]
    results = [
        pack_documents(
            corpus(rows, partitions), tokenizer, PackingConfig(window=50), 5000
        ).collect()
        for partitions in (1, 5)
    ]
    assert to_multiset(results[0]) == to_multiset(results[1])
    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    tokenized_docs = [(doc_id, ids_of(library, text)) for doc_id, text in rows]
    assert [
        (chunk.doc_id, chunk.doc_tokens, chunk.start + i, token)
        for chunk in sort_and_check_pieces(results[0], 50)
        for i, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    ] == [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    ]


def test_cuts_prefer_document_then_sentence_boundaries(corpus, tokenizer, library):
    rows = [(1, "a b c d e f."), (2, "a b. c d e f. g h i j k. l m.")]
    config = PackingConfig(window=12, end_id=50_256, sentence_penalty=2)
    chunks_df = pack_documents(corpus(rows), tokenizer, config)
    sequences = sorted(assemble_sequences(chunks_df, config).collect())
    texts = [
        library.decode(np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ]
    assert texts == ["a b c d e f.", "a b. c d e f.", " g h i j k. l m."]
    assert [(row.length, len(row.ids) // 4) for row in sequences] == [
        (8, 8),
        (8, 8),
        (10, 12),
    ]


def test_query_packs_all_tokens_with_low_padding(
    spark, sample_dir, sample_rows, library
):
    chunks = sort_and_check_pieces(
        queries.sequence_packing(spark, sample_dir).collect(), 1024
    )
    ids_by_doc = {
        doc_id: np.array(ids_of(library, text), "<u4") for doc_id, text in sample_rows
    }
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    for chunk, next_chunk in pairwise(chunks):
        assert next_chunk.start == (chunk.start + chunk.length) % chunk.doc_tokens
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_empty_input_returns_no_chunks(corpus, tokenizer):
    assert pack_documents(corpus([]), tokenizer).collect() == []
