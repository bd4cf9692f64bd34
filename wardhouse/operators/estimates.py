"""Approximate feasibility metrics using mergeable sketches of bounded size per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.model import CONDITION
from wardhouse.operators.labels import attach_labels, match_labels
from wardhouse.operators.measurements import SERIES_KEYS
from wardhouse.records import Records, require_raw_column

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Standard errors of 0.8% for HyperLogLog and 0.4% for theta sketches; rank error of 0.1%.
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 16
_QUANTILE_ACCURACY = 1000


def _patient_hash() -> Column:
    """Hash the patient id, because sketches ignore empty strings, which are valid ids."""
    return F.xxhash64("patient")


def approx_condition_prevalence(records: Records) -> DataFrame:
    """Estimate distinct patients per label by merging per-code HyperLogLog sketches."""
    code_sketches = (
        records.events(CONDITION)
        .groupBy("code")
        .agg(F.hll_sketch_agg(_patient_hash(), _HLL_LOG_SIZE).alias("patients"))
    )
    return (
        attach_labels(
            code_sketches, records.labels(CONDITION).dropna(subset="description")
        )
        .groupBy("description")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patient_estimate")
        )
    )


def approx_measurement_quantiles(
    records: Records, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the exact count and approximate quantiles per measurement code and unit."""
    estimates = F.percentile_approx(
        "value_as_number", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        records.known(records.all_readings())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_active_patients(records: Records, months: int = 12) -> DataFrame:
    """Estimate distinct patients per site, monthly and over a trailing window of ``months``."""
    monthly_sketches = (
        require_raw_column(records.visits(), "organization")
        .dropna(subset=["organization", "start_date"])
        .groupBy("organization", F.trunc("start_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("visit_count"),
            F.hll_sketch_agg(_patient_hash(), _HLL_LOG_SIZE).alias("patients"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    window = (
        Window.partitionBy("organization")
        .orderBy(month_index)
        .rangeBetween(1 - months, 0)
    )
    return monthly_sketches.select(
        "organization",
        "month_start",
        "visit_count",
        F.hll_sketch_estimate("patients").alias("month_patients"),
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(window)).alias(
            "year_patients"
        ),
    )


def approx_cohort_overlap(records: Records, terms: Sequence[str]) -> DataFrame:
    """Estimate cohort union and intersection sizes per pair of terms; needs two or more terms."""
    terms = sorted(set(terms))
    codes = match_labels(records.labels(CONDITION), terms).select("term", "code")
    sketches = records.known(records.all_events(CONDITION).join(codes, "code")).agg(
        F.array(
            *[
                F.theta_sketch_agg(
                    F.when(F.col("term") == term, _patient_hash()), _THETA_LOG_SIZE
                )
                for term in terms
            ]
        ).alias("cohorts")
    )
    indices_a, indices_b = zip(*combinations(range(len(terms)), 2))
    sketch_a = F.col("cohorts")[F.col("a")]
    sketch_b = F.col("cohorts")[F.col("b")]
    union_size = F.theta_sketch_estimate(
        F.theta_union(sketch_a, sketch_b, _THETA_LOG_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(sketch_a, sketch_b)
    )
    pairs = F.inline(
        F.arrays_zip(F.lit(list(indices_a)), F.lit(list(indices_b)))
    ).alias("a", "b")
    return sketches.select("cohorts", pairs).select(
        F.lit(terms)[F.col("a")].alias("term_a"),
        F.lit(terms)[F.col("b")].alias("term_b"),
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )
