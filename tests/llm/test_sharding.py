import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset
from wardhouse.errors import InvalidInputError
from wardhouse.llm import queries
from wardhouse.llm.sharding import shard_documents, write_shards


def expected_size(text):
    return len((text or "").encode()) + 1


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_query_balances_shard_sizes_and_colocates_duplicates(
    spark, sample_dir, sample_rows
):
    rows = queries.kd_tree_shards(spark, sample_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, expected_size(text), zlib.crc32(text.encode()))
        for doc_id, text in sample_rows
    )
    shards = group_by_shard(rows)
    max_doc_size = max(row.size for row in rows)
    mean_shard_size = sum(row.size for row in rows) / 16
    assert sorted(shards) == list(range(16))
    assert all(
        abs(sum(row.size for row in rows) - mean_shard_size) <= max_doc_size
        for rows in shards.values()
    )
    duplicate_counts = Counter((row.text_crc32, row.size) for row in rows)
    small_group_rows = [
        row
        for row in rows
        if duplicate_counts[row.text_crc32, row.size] * row.size <= max_doc_size
    ]
    assert len({(r.text_crc32, r.shard) for r in small_group_rows}) == len(
        {r.text_crc32 for r in small_group_rows}
    )


def test_splits_grid_into_quadrants_of_target_size(corpus, tmp_path):
    docs = corpus([(n, f"{n:03}") for n in range(400)])
    dimensions = [F.floor(F.col("doc_id") / 20), F.col("doc_id") % 20]
    sharded_df = shard_documents(docs, dimensions, target_bytes=400, carry=["*"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(4):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        quadrant_ids = [
            n for n in range(400) if 2 * (n >= 200) + (n % 20 >= 10) == shard
        ]
        assert shard_table["doc_id"].to_pylist() == quadrant_ids
        assert shard_table["text"].to_pylist() == [f"{n:03}" for n in quadrant_ids]


def test_uses_weighted_medians_and_splits_large_duplicate_groups(corpus):
    rows = [(n, f"{n:0{1 + n // 4}}") for n in range(200)]
    rows += [(1000 + n, "copy") for n in range(1000)] + [(5000, "repeated")] * 600
    shards = group_by_shard(
        shard_documents(corpus(rows), [F.length("text")], shards=3).collect()
    )
    mean_shard_size = sum(expected_size(text) for _, text in rows) / 3
    assert [sum(r.size for r in shards[n]) for n in range(3)] == pytest.approx(
        [mean_shard_size] * 3, abs=51
    )


def test_assigns_shards_for_edge_case_rows_and_dimensions(corpus):
    edge_values = F.array(
        *[F.lit(float(x)) for x in ("nan", "inf", "-inf", 1)], F.lit(None)
    )
    dimensions = [
        F.get(edge_values, F.col("doc_id") % 5),
        F.lit(None).cast("int"),
        "text",
        "size",
    ]
    results = [
        shard_documents(
            corpus(EDGE_CASE_ROWS, partitions), dimensions, shards=2
        ).collect()
        for partitions in (1, 4)
    ]
    assert to_multiset(row[:2] for row in results[0]) == to_multiset(
        (i, expected_size(text)) for i, text in EDGE_CASE_ROWS
    )
    assert set(group_by_shard(results[0])) <= {0, 1}
    assert to_multiset(results[0]) == to_multiset(results[1])


def test_empty_input_returns_no_rows_and_empty_dimensions_raise(corpus):
    assert shard_documents(corpus([]), ["doc_id"], shards=16).collect() == []
    with pytest.raises(InvalidInputError):
        shard_documents(corpus([]), [])
