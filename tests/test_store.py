"""Tests for store commits, merged tables and the scratch folder."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_sorted_tuples
from wardhouse.errors import ConcurrentWriteError, MissingInputError
from wardhouse.operators.relational import create_literal_df
from wardhouse.sources.merged import MergedTable, sum_table
from wardhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from wardhouse.sources.store import Store, open_tables, read_cdm_table


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store"))
    revision = store.replace()
    revision.write_all({"a": spark.range(1), "b": spark.range(2)})
    revision.commit(note="kept")
    return store


def test_uncommitted_writes_are_not_visible(spark, store):
    store.amend().write("a", spark.range(5))
    assert read_cdm_table(spark, store.root, "a").count() == 1


def test_amend_keeps_other_tables_and_preserves_snapshot_isolation(spark, store):
    old_snapshot = store.open()
    revision = store.amend()
    revision.write("a", spark.range(5))
    revision.append("b", spark.range(2))
    revision.commit()
    new_snapshot = open_tables(spark, store.root)
    assert (
        new_snapshot["a"].count(),
        new_snapshot["b"].count(),
        new_snapshot.notes,
    ) == (5, 4, {"note": "kept"})
    assert (old_snapshot["a"].count(), old_snapshot["b"].count()) == (1, 2)
    assert store.superseded() == old_snapshot.paths("a")


def test_replace_drops_other_tables_without_deleting_files(spark, store):
    old_folders = store.open().paths("a") + store.open().paths("b")
    revision = store.replace()
    revision.write("a", spark.range(5))
    assert list(revision.commit()) == ["a"]
    assert store.superseded() == old_folders
    assert all(map(os.listdir, old_folders))


def test_second_concurrent_commit_fails(store):
    first, second = store.amend(), store.amend()
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()


def test_error_message_names_missing_store_or_table(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="no warehouse at .*nowhere"):
        read_cdm_table(spark, str(tmp_path / "nowhere"), "person")
    with pytest.raises(MissingInputError, match="no table 'person'"):
        read_cdm_table(spark, store.root, "person")


def test_merged_table_is_consistent_across_compactions(spark, store):
    table = MergedTable("counts", sum_table("counts", ["key"]).merge, max_parts=2)
    for expected_count in range(1, 6):
        revision = store.amend()
        table.add(
            revision, create_literal_df(spark, [("k", 1)], "key string, n bigint")
        )
        snapshot = revision.commit()
        assert to_sorted_tuples(table.read(snapshot)) == [("k", expected_count)]
        assert len(snapshot.paths("counts")) <= 2


def test_appended_rows_are_compacted_into_few_folders(spark, store, monkeypatch):
    monkeypatch.setattr("wardhouse.sources.store._COMPACTED_AT_ONCE", 2)
    (base_path,) = store.open().paths("a")
    for i in range(1, 8):
        revision = store.amend()
        assert to_sorted_tuples(revision.append("a", spark.range(i, i + 1))) == [(i,)]
        snapshot = revision.commit()
        assert (
            snapshot.paths("a")[0] == base_path
            and len(snapshot.paths("a")) == 1 + i.bit_count()
        )
    assert to_sorted_tuples(snapshot["a"]) == list(zip(range(8)))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(3), F.count("*"))
    second_df, count = checkpointer.advance(first_df.filter("id > 0"), F.count("*"))
    assert not os.path.exists(first_df.inputFiles()[0].removeprefix("file://"))
    assert count == second_df.count() == 2


def test_scratch_scope_uses_checkpoint_folder_and_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert get_checkpoint_folder(spark).removeprefix("file:") in scoped_file
    assert not os.path.exists(scoped_file.removeprefix("file://"))
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_folder_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
