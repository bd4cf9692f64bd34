"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.comparing import to_sorted_tuples, query_typed_tables
from wardhouse.operators import estimates
from wardhouse.queries import cohorts as queries
from wardhouse.records import RawRecords


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_condition_prevalence_is_within_tolerance(spark, data_dir):
    exact = query_typed_tables(
        data_dir,
        """SELECT l.description, count(DISTINCT patient)
        FROM conditions JOIN condition_labels l USING (code)
        WHERE l.description IS NOT NULL GROUP BY ALL""",
    )
    assert dict(
        to_sorted_tuples(queries.approx_condition_prevalence(spark, data_dir))
    ) == approx_count(dict(exact))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = query_typed_tables(
        data_dir,
        "SELECT code, unit, list(number ORDER BY number) FROM readings GROUP BY ALL",
    )
    series = {(code, unit): values for code, unit, values in exact}
    for code, unit, n, *approx_values in queries.approx_measurement_quantiles(
        spark, data_dir
    ).collect():
        values = series.pop((code, unit))
        assert n == len(values) and approx_values == sorted(approx_values)
        for quantile, value in zip(estimates.QUANTILES.values(), approx_values):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - n / 100 - 1 <= quantile * n <= max_rank + n / 100 + 1
            )
    assert not series


def test_approx_monthly_and_rolling_year_active_patients_are_within_tolerance(
    spark, data_dir
):
    exact = query_typed_tables(
        data_dir,
        """, dated AS (SELECT *, date_trunc('month', start_date)::DATE AS month FROM visits)
        SELECT m.organization, m.month, count(*) FILTER (v.month = m.month),
            count(DISTINCT patient) FILTER (v.month = m.month), count(DISTINCT patient)
        FROM (SELECT DISTINCT organization, month FROM dated) m
        JOIN dated v ON v.organization = m.organization
            AND v.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY ALL""",
    )
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in sorted(exact)
    ]
    assert to_sorted_tuples(queries.approx_active_patients(spark, data_dir)) == expected


def assert_overlap_estimates(rows, cohorts):
    assert [row[:2] for row in rows] == list(combinations(sorted(cohorts), 2))
    for term_a, term_b, union_size, intersection_size in rows:
        a, b = cohorts[term_a], cohorts[term_b]
        tolerance = max(0.03 * len(a | b), 2)
        assert (
            abs(union_size - len(a | b)) <= tolerance
            and abs(intersection_size - len(a & b)) <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_approx_cohort_overlap_is_within_tolerance(spark, data_dir):
    patient_labels = query_typed_tables(
        data_dir,
        "SELECT patient, l.description FROM conditions JOIN condition_labels l USING (code)",
    )
    cohorts = {
        term: {
            patient
            for patient, label in patient_labels
            if term in (label or "").lower()
        }
        for term in queries.OVERLAP_TERMS
    }
    assert_overlap_estimates(
        to_sorted_tuples(queries.approx_cohort_overlap(spark, data_dir)), cohorts
    )


def test_estimates_are_within_tolerance_for_cohorts_too_large_for_exact_sketches(spark):
    id_ranges = {"first": (0, 300_000), "second": (200_000, 400_000)}
    first_df, second_df = (
        spark.range(*id_range).selectExpr(
            "string(id) AS patient", f"'{term}' AS code", f"'{term}' AS description"
        )
        for term, id_range in id_ranges.items()
    )
    conditions_df = first_df.union(second_df).selectExpr(
        "*", "'' AS encounter", "'' AS start", "'' AS stop"
    )
    patients_df = spark.range(400_000).selectExpr("string(id) AS id")
    records = RawRecords({"patients": patients_df, "conditions": conditions_df})
    cohorts = {term: set(range(*id_range)) for term, id_range in id_ranges.items()}
    assert_overlap_estimates(
        to_sorted_tuples(estimates.approx_cohort_overlap(records, list(id_ranges))),
        cohorts,
    )
    sizes = {term: len(members) for term, members in cohorts.items()}
    assert dict(
        to_sorted_tuples(estimates.approx_condition_prevalence(records))
    ) == approx_count(sizes)
