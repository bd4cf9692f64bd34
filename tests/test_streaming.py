"""Tests that streams match batch results regardless of order, batching, restarts and crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
    query_typed_tables,
)
from tests.tables import make_dirty_tables, write_rows
from wardhouse.queries.statements import build_sql_statement
from wardhouse.sources.store import Revision, Store
from wardhouse.streaming.feeds import StoreSink
from wardhouse.streaming.jobs import STREAM_JOBS


def get_feed_table(feed):
    return feed if feed == "cohort_requests" else f"raw_{feed}"


def inject_batch_failure(monkeypatch, after_commit):
    """Make the next micro-batch fail just before or just after its commit."""
    original_commit = Revision.commit

    def failing_commit(revision, **metadata):
        monkeypatch.setattr(Revision, "commit", original_commit)
        if after_commit:
            original_commit(revision, **metadata)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Revision, "commit", failing_commit)


def run_with_failures(spark, job_name, data_dir, monkeypatch):
    """Stream each shuffled feed as three files, injecting a failure into two micro-batches."""
    job = STREAM_JOBS[job_name]
    tables = make_dirty_tables()
    feeds = {
        get_feed_table(feed): tables.pop(get_feed_table(feed)) for feed in job.feeds
    }
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    for rows in feeds.values():
        random.Random(2).shuffle(rows)

    def ingest_part(part):
        for table, rows in feeds.items():
            write_rows(
                data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
        return job.catch_up(
            str(data_dir), StoreSink(Store(spark, str(data_dir / "store"))), 1
        )

    for part, after_commit in enumerate([False, True]):
        inject_batch_failure(monkeypatch, after_commit)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            ingest_part(part)
    return ingest_part(2)


@pytest.mark.parametrize(
    "name", [name for name in STREAM_JOBS if name != "measurements"]
)
def test_stream_processes_records_exactly_once(
    spark, name, awkward_dir, tmp_path, monkeypatch
):
    result_df = run_with_failures(spark, name, tmp_path, monkeypatch)
    assert_matches_sql(
        result_df.dtypes,
        result_df.collect(),
        build_sql_statement(f"stream_{name}"),
        awkward_dir,
    )


def test_measurements_are_written_exactly_once_with_consecutive_ids(
    spark, awkward_dir, tmp_path, monkeypatch
):
    result_df = run_with_failures(spark, "measurements", tmp_path, monkeypatch)
    expected = query_typed_tables(
        awkward_dir,
        "SELECT person_id, 0, start_date, 32817, number, units, code, visit_occurrence_id "
        "FROM measurements",
    )
    assert_same_rows(result_df.drop("measurement_id").collect(), expected)
    assert to_sorted_tuples(result_df, "measurement_id") == list(
        zip(range(1, len(expected) + 1))
    )
