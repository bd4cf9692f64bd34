"""Fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from wardhouse.llm.queries import load_default_tokenizer
from wardhouse.operators.relational import create_literal_df

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_key digest content salt length group_size kept keep_id n_words base_failed rule size "
    "shard slot tie node root n_shingles component_id ids word position bytes head lane start "
    "offset n_tokens n_bytes spans findings licences paragraph document attempts junk draw"
).split()


@pytest.fixture
def corpus(spark):
    """Return a factory for partitioned ``(doc_id, text)`` DataFrames with conflicting columns."""

    def make_corpus(rows, partitions=3):
        docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
            partitions
        )
        return docs.selectExpr(
            "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
        )

    return make_corpus


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
