"""Shared test fixtures. TEST_DATA_DIR must point to the directory with the sample datasets."""

from __future__ import annotations

import os
import shutil
from contextlib import ExitStack

import pytest

from tests.tables import make_dirty_tables, write_tables
from wardhouse.records import RawRecords
from wardhouse.session import sql_settings, start_session
from wardhouse.sources.store import open_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_raw(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


@pytest.fixture
def records_of(spark, tmp_path_factory):
    """Return a factory that builds ``RawRecords`` from rows keyed by table name."""

    def make_records(**tables):
        data_dir = write_tables(tmp_path_factory.mktemp("rows"), **tables)
        return RawRecords(open_tables(spark, data_dir))

    return make_records


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(sql_settings(spark, overrides))
