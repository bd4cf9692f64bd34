"""Process a log of cohort requests in a single batch.

Only four operations are allowed, and they return aggregates only. Each distinct query is computed
once, however often it was requested, and the patient tables are scanned once per operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import strip_whitespace
from wardhouse.model import CONDITION, MEASUREMENT
from wardhouse.operators import cohorts
from wardhouse.operators.labels import match_term_table
from wardhouse.operators.relational import lookup, union_all
from wardhouse.records import Records
from wardhouse.session import map_concurrently
from wardhouse.sources.scratch import materialize

TOTAL_PATIENTS = "total_patients"
COHORT_BY_CONDITION = "cohort_by_condition"
CONDITION_PREVALENCE = "condition_prevalence"
MEASUREMENT_SUMMARY = "measurement_summary"
ALLOWED_OPERATIONS = (
    TOTAL_PATIENTS,
    COHORT_BY_CONDITION,
    CONDITION_PREVALENCE,
    MEASUREMENT_SUMMARY,
)

_SEARCHED_DOMAINS = {COHORT_BY_CONDITION: CONDITION, MEASUREMENT_SUMMARY: MEASUREMENT}
_GENDER_COUNT_COLUMNS = [f"n_{gender}" for gender in cohorts.GENDERS]
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_allowed_operation(column: str) -> Column:
    """Check whether the column exactly matches an allowed operation; false for null."""
    return F.coalesce(F.col(column).isin(*ALLOWED_OPERATIONS), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, adding ``status``, ``error`` and a parsed ``argument``."""
    is_search = F.col("operation").isin(*_SEARCHED_DOMAINS)
    is_ranking = F.col("operation") == CONDITION_PREVALENCE
    term = F.nullif(strip_whitespace("term"), F.lit(""))
    raw_top_n = F.coalesce(
        F.col("top_n").cast("string"), F.lit(str(cohorts.DEFAULT_TOP_N))
    )
    # Cast to double so that arbitrarily large integers are clamped instead of overflowing.
    clamped = F.least(
        F.greatest(raw_top_n.try_cast("double"), F.lit(1)), F.lit(cohorts.MAX_TOP_N)
    )
    top_n = F.when(
        raw_top_n.rlike(_INTEGER_PATTERN), clamped.cast("int").cast("string")
    )
    error = F.when(~is_allowed_operation("operation"), "operation").when(
        F.isnull("argument"), F.when(is_search, "term").otherwise("top_n")
    )
    return (
        requests.distinct()
        .withColumn(
            "argument", F.when(is_search, term).when(is_ranking, top_n).otherwise("")
        )
        .withColumn("error", error)
        .withColumn("status", F.when(F.isnull("error"), "OK").otherwise("ERROR"))
    )


def run_cohort_requests(records: Records, validated_requests: DataFrame) -> DataFrame:
    """Return one row per request from `validate_requests`. Rejected requests have null results."""

    def find_matches(operation: str) -> DataFrame:
        requests = validated_requests.filter(
            (F.col("operation") == operation) & F.isnull("error")
        )
        labels = records.labels(_SEARCHED_DOMAINS[operation])
        matches = match_term_table(
            labels, requests.select(F.col("argument").alias("term"))
        )
        return materialize(matches.select("term", "code"))

    matches = map_concurrently(
        validated_requests.sparkSession, find_matches, _SEARCHED_DOMAINS
    )
    results_by_operation = {
        TOTAL_PATIENTS: cohorts.total_patients(records)
        .toDF("n")
        .withColumn("argument", F.lit("")),
        COHORT_BY_CONDITION: _cohort_sizes(records, matches[COHORT_BY_CONDITION]),
        CONDITION_PREVALENCE: _build_top_n_rankings(records),
        MEASUREMENT_SUMMARY: cohorts.summarize_matches(
            records, matches[MEASUREMENT_SUMMARY]
        ),
    }
    results = union_all(
        df.withColumnRenamed("term", "argument").withColumn(
            "operation", F.lit(operation)
        )
        for operation, df in results_by_operation.items()
    )
    default_count = F.when(F.isnull("error"), 0)
    default_gender_count = F.when(
        F.col("operation") == COHORT_BY_CONDITION, default_count
    )
    return lookup(
        validated_requests, results, ["operation", "argument"], "left"
    ).select(
        "request_id",
        "status",
        "error",
        F.coalesce("n", default_count).alias("n"),
        *[
            F.coalesce(column, default_gender_count).alias(column)
            for column in _GENDER_COUNT_COLUMNS
        ],
        "mean_exact",
        "mean",
        "min_value",
        "max_value",
        "unit",
        "labels",
        "patient_counts",
    )


def _cohort_sizes(records: Records, matches: DataFrame) -> DataFrame:
    """Compute cohort sizes by gender per term. Terms that match the same codes share a cohort.

    Patients are first counted per profile: the set of their codes that match any request. A
    profile counts towards a cohort only at their first shared code, which avoids a distinct and
    lets each task partially aggregate by cohort before the shuffle.
    """
    code_set = F.sort_array(F.collect_set("code"))
    term_cohorts = materialize(
        matches.groupBy("term")
        .agg(code_set.alias("selected"))
        .withColumn("cohort", F.md5(F.to_json("selected")))
    )
    distinct_cohorts = term_cohorts.select("cohort", "selected").distinct()
    cohort_codes = distinct_cohorts.select(
        "cohort", F.explode("selected").alias("code")
    )
    profiles = (
        records.all_events(CONDITION)
        .join(matches, "code", "left_semi")
        .groupBy("patient")
        .agg(code_set.alias("profile"))
        .join(records.patients, "patient")
        .groupBy("profile")
        .agg(*cohorts.gender_count_aggregates())
    )
    already_counted = F.arrays_overlap(
        F.slice("profile", 1, F.col("place")), "selected"
    )
    sizes = (
        profiles.select("*", F.posexplode("profile").alias("place", "code"))
        .join(cohort_codes, "code")
        .join(distinct_cohorts, "cohort")
        .filter(~already_counted)
        .groupBy("cohort")
        .agg(*[F.sum(column).alias(column) for column in ("n", *_GENDER_COUNT_COLUMNS)])
    )
    return lookup(term_cohorts.drop("selected"), sizes, "cohort").drop("cohort")


def _build_top_n_rankings(records: Records) -> DataFrame:
    """Precompute the prevalence ranking for every allowed ``top_n`` value."""
    top_n_values = F.sequence(F.lit(1), F.lit(cohorts.MAX_TOP_N))
    top_conditions = F.slice("ranking", 1, F.col("length"))
    return (
        cohorts.condition_ranking(records, cohorts.MAX_TOP_N)
        .withColumn("length", F.explode(top_n_values))
        .select(
            F.col("length").cast("string").alias("argument"),
            F.size(top_conditions).cast("long").alias("n"),
            top_conditions["description"].alias("labels"),
            top_conditions["patient_count"].alias("patient_counts"),
        )
    )
