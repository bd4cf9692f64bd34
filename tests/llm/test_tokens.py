import hashlib
import json
import os
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset
from wardhouse.errors import InvalidInputError
from wardhouse.llm import queries
from wardhouse.llm.tokens.counting import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from wardhouse.llm.tokens.tokenizer import Tokenizer
from wardhouse.llm.tokens.word_table import decode_documents, encode_documents
from wardhouse.operators.relational import create_literal_df

EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85 ᠎ 　'.,!<é日²٣🙂́\U00011f04a1s"]
EDGE_CASE_CHARS += [
    "  ",
    "'s",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    " word",
]
RNG = np.random.default_rng(0)
ROWS = EDGE_CASE_ROWS + [
    (100 + n, "".join(RNG.choice(EDGE_CASE_CHARS, 30))) for n in range(400)
]


def ids_of(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3)).map("".join)
    )
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library, texts):
    ids, offsets = tokenizer.encoder().encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [ids_of(library, text) for text in texts]


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(InvalidInputError):
        Tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("frequent_words", [0, 300, 500_000])
def test_word_table_encoding_matches_reference_tokenizer(
    corpus, tokenizer, library, frequent_words
):
    encoded_df = encode_documents(corpus(ROWS), tokenizer, frequent_words).drop(
        "id_bytes"
    )
    assert to_multiset(encoded_df.collect()) == to_multiset(
        (doc_id, ids_of(library, text)) for doc_id, text in ROWS
    )


@pytest.mark.parametrize(
    "merges", [[], [["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "Ā"], ["Ā", "ā"]]]
)
def test_word_splitting_preserves_token_boundaries(
    spark, corpus, library, tmp_path, merges
):
    # In a byte-level BPE vocabulary, these characters encode space, newline, 0x00 and 0x01.
    tokenizer_config = json.loads(library.to_str())
    model = tokenizer_config["model"]
    model["merges"] += merges
    model["vocab"] |= {"".join(pair): 50_257 + n for n, pair in enumerate(merges)}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    rows = list(enumerate(map("".join, product(" \n\xa0\0\1.a", repeat=5))))
    encoded_df = encode_documents(corpus(rows), Tokenizer(spark, str(path)), 50).drop(
        "id_bytes"
    )
    extended_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    assert to_multiset(encoded_df.collect()) == to_multiset(
        (n, ids_of(extended_tokenizer, text)) for n, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer, library):
    id_lists = [
        RNG.integers(0, 400 if n % 2 else 50_257, 20).tolist() for n in range(200)
    ]
    id_lists += [[], [50_256], [64, 99_999, 65], [262] * 700_000]
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    rows = [*enumerate(id_lists), (None, None), (None, [64, None])]
    encoded_df = create_literal_df(spark, rows, "id long, ids array<int>").coalesce(1)
    decoded = decode_documents(encoded_df, tokenizer).collect()
    assert to_multiset(decoded) == to_multiset([*expected, (None, ""), (None, "a")])


def test_round_trip_query_hashes_ids_and_text(spark, sample_dir, sample_rows, library):
    def expected_row(doc_id, text):
        ids = np.array(ids_of(library, text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    actual = queries.bpe_round_trip(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(expected_row(*row) for row in sample_rows)


def test_count_table_lookup_requires_exact_key_match():
    keys = [b"a", b"a\0", b"x" * 15, *(b"%d" % n for n in range(2000))]
    counts = 1 + np.arange(len(keys)) % 15
    table = TokenCountTable(pa.array(keys), counts)
    assert table.lookup(pa.array(keys)).tolist() == counts.tolist()
    assert not table.lookup(
        pa.array([b"a\0\0", b"x" * 16, b"x" * 271, b"\0", b"2000"])
    ).any()


@pytest.mark.parametrize("capacity", [0, 50])
def test_token_counts_are_independent_of_table_capacity(
    corpus, tokenizer, library, capacity
):
    table = build_token_count_table(corpus(ROWS), tokenizer, capacity)
    assert to_multiset(
        count_tokens(corpus(ROWS), tokenizer, table).collect()
    ) == to_multiset(
        (doc_id, len((text or "").encode()), len(ids_of(library, text)))
        for doc_id, text in ROWS
    )


def test_count_table_keeps_most_frequent_pre_tokens_across_partitions(
    corpus, tokenizer
):
    docs = corpus(
        [(n, f"{n} often often often kalominu kalominu") for n in range(99)], 33
    )
    table = build_token_count_table(docs, tokenizer, 2)
    counts = table.lookup(pa.array([b" often", b" kalominu", b"7"]))
    assert (counts > 0).tolist() == [True, True, False]


def test_query_counts_tokens_without_shuffle(
    spark, sample_dir, sample_rows, library, capsys
):
    counts_df = queries.token_counts(spark, sample_dir)
    expected_counts = [
        (i, len(text.encode()), len(ids_of(library, text))) for i, text in sample_rows
    ]
    assert to_multiset(counts_df.collect()) == to_multiset(
        (*row, row[2] > 512) for row in expected_counts
    )
    counts_df.explain()
    assert not re.search("Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(corpus, tokenizer):
    empty_df = corpus([])
    assert (
        decode_documents(encode_documents(empty_df, tokenizer), tokenizer).collect()
        == []
    )
    assert (
        count_tokens(
            empty_df, tokenizer, build_token_count_table(empty_df, tokenizer)
        ).collect()
        == []
    )
