import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, split_words
from wardhouse.llm import queries
from wardhouse.llm.dedup.exact import drop_exact_duplicates, exact_duplicates

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "a b"),
    (21, "a\n\tb"),
    (22, "ab  "),
    (23, "a b"),
    *[(1000 + n, "crowded" + " " * (n % 3)) for n in range(900)],
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            sort_key[2],
            min(sort_keys)[2],
            len(sort_keys),
            sort_key == min(sort_keys),
            content,
        )
        for content, sort_keys in groups.items()
        for sort_key in sort_keys
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(corpus):
    expected = [
        (*r[:4], hashlib.sha256(r[4].encode()).hexdigest())
        for r in expected_groups(ROWS)
    ]
    assert (20, 21, 3, False) in [row[:4] for row in expected]
    assert to_multiset(
        exact_duplicates(corpus(ROWS, 5), salts=2).collect()
    ) == to_multiset(expected)


def test_hash_collisions_do_not_merge_distinct_texts(corpus):
    actual_df = exact_duplicates(
        corpus(ROWS), digest=lambda content: F.length(content) % 2
    )
    assert to_multiset(row[:4] for row in actual_df.collect()) == to_multiset(
        r[:4] for r in expected_groups(ROWS)
    )


def test_keeps_one_full_row_per_group(corpus):
    docs = corpus(ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, "".join(split_words(row.text))) for row in deduped_df.collect()
    ) == to_multiset({(row[1], row[4]) for row in expected_groups(ROWS)})


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(corpus, operator):
    assert operator(corpus([])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.load_sql("exact_dedup"))
    actual_df = queries.exact_dedup(spark, sample_dir)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())
