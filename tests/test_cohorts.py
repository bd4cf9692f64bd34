"""Test parameter handling in the cohort queries."""

import pytest

from tests.comparing import to_sorted_tuples
from wardhouse.operators import cohorts
from wardhouse.queries.inputs import load_raw_records


@pytest.fixture(scope="module")
def records(spark, sample_dir):
    return load_raw_records(spark, sample_dir)


@pytest.mark.parametrize(("top_n", "rows"), [(-3, 1), (5, 5), (250, 100)])
def test_condition_prevalence_clamps_top_n(records, top_n, rows):
    assert cohorts.condition_prevalence(records, top_n).count() == rows


@pytest.mark.parametrize(
    ("offset", "limit", "positions"), [(-5, 0, [1]), (5, 5000, [6, 7]), (7, 10, [])]
)
def test_paginate_clamps_offset_and_limit_and_reports_total(
    records, offset, limit, positions
):
    page_df = cohorts.paginate(cohorts.condition_ranking(records, 7), offset, limit)
    assert to_sorted_tuples(page_df, "position", "total") == [
        (position, 7) for position in positions
    ]


def test_measurement_summary_can_deduplicate_codes_and_group_by_unit(records_of):
    measurements = [("Height", "180", "cm"), ("Standing height", "70", "in")]
    records = records_of(
        raw_patients=[{"id": "p"}],
        raw_observations=[
            {"patient": "p", "type": "numeric", "code": "h"}
            | {"description": label, "value": value, "units": unit}
            for label, value, unit in measurements
        ],
    )

    def summarize(**options):
        summary_df = cohorts.measurement_summary(records, ["height"], **options)
        return to_sorted_tuples(summary_df, "n", "mean", "unit")

    assert summarize() == [(4, 125.0, "cm")]
    assert summarize(distinct_codes=True) == [(2, 125.0, "cm")]
    assert summarize(distinct_codes=True, by_unit=True) == [
        (1, 70.0, "in"),
        (1, 180.0, "cm"),
    ]
