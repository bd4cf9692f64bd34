"""Tests for building, remapping, extracting from and updating a stored warehouse."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
    query_typed_tables,
)
from wardhouse.errors import InvalidInputError
from wardhouse.model import RAW_TABLES
from wardhouse.operators.privacy import pseudonymise
from wardhouse.plans.persons import release_pseudonymised
from wardhouse.queries.statements import build_sql_statement
from wardhouse.sources.store import open_tables

# Dummy secret, used only in these tests.
SECRET = b"a secret of sufficient length"


def assert_matches_reference_query(df, query_name, data_dir):
    assert_matches_sql(
        df.dtypes, df.collect(), build_sql_statement(query_name), data_dir
    )


def write_concept_map(path, *rows):
    header = "source_code,source_vocabulary_id,target_concept_id,invalid_reason"
    path.write_text("\n".join([header, *rows]))
    return str(path)


def test_release_preserves_referential_integrity_and_removes_identifiers(
    spark, sample_dir, tmp_path
):
    raw_tables = open_tables(spark, sample_dir)
    report = release_pseudonymised(raw_tables, SECRET, str(tmp_path)).report
    expected = query_typed_tables(
        sample_dir,
        """SELECT year(birth_date), gender_source_value,
            (SELECT count(*) FROM all_visits v WHERE v.patient = p.patient),
            (SELECT count(*) FROM all_events e WHERE e.patient = p.patient)
        FROM persons p""",
    )
    assert_same_rows(report.drop("pseudonym").collect(), expected)
    assert report.select("pseudonym").distinct().count() == len(expected)

    released_tables = open_tables(spark, str(tmp_path))
    pii_columns = {
        "ssn",
        "drivers",
        "passport",
        "first_name",
        "last_name",
        "address",
        "city",
        "zip",
    }
    assert (
        set(released_tables["patients"].columns)
        == set(raw_tables["patients"].columns) - pii_columns
    )
    patient_ids = {row.id for row in raw_tables["patients"].collect()}
    for table in RAW_TABLES:
        rows = released_tables[table].collect()
        assert len(rows) == raw_tables[table].count()
        assert not patient_ids & {
            value.lower() for row in rows for value in row if value
        }


def test_pseudonyms_depend_on_secret_and_plan_does_not_leak_it(awkward_raw, capsys):
    first_df, same_secret_df, other_secret_df = (
        pseudonymise(awkward_raw, secret)["patients"]
        for secret in (SECRET, SECRET, SECRET + b"!")
    )
    assert to_sorted_tuples(first_df, "id") == to_sorted_tuples(same_secret_df, "id")
    assert not set(to_sorted_tuples(first_df, "id")) & set(
        to_sorted_tuples(other_secret_df, "id")
    )
    first_df.collect()
    first_df.explain(extended=True)
    assert "3636" not in capsys.readouterr().out.replace("#3636", "")
    with pytest.raises(InvalidInputError):
        pseudonymise(awkward_raw, b"short")
