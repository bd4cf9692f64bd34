"""Tests that each data quality check passes on valid data and fails on an injected defect."""

import json

import pytest

from tests.comparing import get_physical_plan
from tests.tables import make_valid_tables, write_tables
from wardhouse.operators.cdm import DerivedCdm
from wardhouse.operators.vocabulary import mapping_coverage
from wardhouse.queries import quality as queries
from wardhouse.queries.statements import build_sql_statement
from wardhouse.sources.store import open_tables


@pytest.fixture(scope="module")
def cdm(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("sound"), **make_valid_tables())
    return DerivedCdm(open_tables(spark, data_dir)).prepare()


def get_failed_checks(report):
    return {row.check_name: row for row in report.collect() if not row.passed}


def test_prepared_tables_are_not_recomputed_on_read(cdm):
    assert [
        name for name, df in cdm.items() if "Exchange" in get_physical_plan(df)
    ] == []
