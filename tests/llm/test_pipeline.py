from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, replace_random_words, generate_text


def write_corpus(data_dir, rows, labels):
    doc_ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    doc_columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(doc_columns), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    clean = {n: generate_text(n, 150) for n in range(10, 30)}
    low_quality = {n: generate_text(n, 150).replace(" ", "### ") for n in range(30, 40)}
    # Fake password, used only for this test.
    secret_text = f'{generate_text(1, 50)} db_pwd = "Xk9!pq7#"'
    rows = [
        *clean.items(),
        *low_quality.items(),
        (10, clean[10]),
        (1, None),
        (2, "short"),
        (3, secret_text),
    ]
    rows += [
        (50, clean[11].replace(" ", "", 1)),
        (51, replace_random_words(clean[12], 0, 1)),
    ]
    labels = dict.fromkeys(range(10, 25), 1) | dict.fromkeys(range(30, 36), 0)
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels)).collect()
    ):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    texts = {
        doc_id: library.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    }
    assert texts == clean | {3: secret_text.replace("Xk9!pq7#", "[SECRET]")}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, corpus, tmp_path, name, stage, rows
):
    docs = corpus(rows)
    result_df = stage(spark, docs, write_corpus(tmp_path, [], {}))
    assert name == "packing" or result_df.dtypes == docs.dtypes
    retained_df = result_df.filter("start = 0") if name == "packing" else result_df
    expected_counts = {"quality_rules": 7, "exact_dedup": 11, "near_dedup": 13}
    assert len(retained_df.collect()) == (
        expected_counts.get(name, len(rows)) if rows else 0
    )


def test_redaction_recomputes_n_chars(spark, tmp_path):
    # Fake password, used only for this test.
    data_dir = write_corpus(tmp_path, [(1, "pwd=Xk9!pq7-Xk9!pq7"), (2, None)], {})
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    redacted_df = corpus_pipeline.remove_secrets(spark, docs, data_dir).select(
        "text", "n_chars"
    )
    assert set(map(tuple, redacted_df.collect())) == {
        ("pwd=[SECRET]", 12),
        (None, None),
    }
