"""Cohort queries. Search terms are passed as literal values, never interpolated into SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardhouse.model import CONDITION, MEASUREMENT
from wardhouse.operators.labels import attach_labels, match_labels
from wardhouse.operators.relational import create_literal_df, lookup
from wardhouse.records import Records
from wardhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

DEFAULT_TOP_N = 10
MAX_TOP_N = 100
MAX_PAGE_SIZE = 1000
GENDERS = ("male", "female", "unknown")


def total_patients(records: Records) -> DataFrame:
    """Return a single row with the patient count, including deceased patients."""
    return records.patients.agg(F.count("*").alias("total_patients"))


def condition_ranking(records: Records, top_n: int) -> DataFrame:
    """Return a single row whose ``ranking`` array holds the ``top_n`` labels by patient count.

    ``top_n`` is clamped to 1-100. A patient counts toward every label of each of their codes. Ties
    are broken by label, nulls last.
    """
    labelled = attach_labels(records.all_events(CONDITION), records.labels(CONDITION))
    top_conditions = (
        records.known(labelled.select("patient", "description").distinct())
        .groupBy("description")
        .agg(F.count("*").alias("patient_count"))
        .select(
            F.struct(
                (-F.col("patient_count")).alias("fewer"),
                F.isnull("description").alias("unnamed"),
                "description",
                "patient_count",
            ).alias("leader")
        )
        .orderBy("leader")
        .limit(min(max(top_n, 1), MAX_TOP_N))
    )
    return top_conditions.agg(F.sort_array(F.collect_list("leader")).alias("ranking"))


def paginate(ranking: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """Return one page of a `condition_ranking` as rows, with the ranking's length as ``total``."""
    first_pos = max(offset, 0)
    last_pos = first_pos + min(max(limit, 1), MAX_PAGE_SIZE) - 1
    return (
        ranking.select(F.size("ranking").alias("total"), F.posexplode("ranking"))
        .filter(F.col("pos").between(first_pos, last_pos))
        .select(
            (F.col("pos") + 1).alias("position"),
            "col.description",
            "col.patient_count",
            F.col("total").cast("long"),
        )
    )


def condition_prevalence(records: Records, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return ``position, description, patient_count`` for the most frequent conditions."""
    return paginate(condition_ranking(records, top_n), limit=MAX_TOP_N).drop("total")


def condition_cohorts(records: Records, terms: Sequence[str]) -> DataFrame:
    """Return ``term, patient, index_date`` for patients with a code whose label matches a term.

    ``index_date`` is the start date of the patient's earliest matching condition.
    """
    codes = match_labels(records.labels(CONDITION), terms).select("term", "code")
    cohort_entries = (
        records.all_events(CONDITION)
        .join(codes, "code")
        .groupBy("term", "patient")
        .agg(F.min("start_date").alias("index_date"))
    )
    return records.known(cohort_entries)


def condition_cohort(records: Records, term: str) -> DataFrame:
    """Return ``patient, index_date`` for a single term's cohort."""
    return condition_cohorts(records, [term]).drop("term")


def cohort_by_gender(cohorts: DataFrame, patients: DataFrame) -> DataFrame:
    """Count `condition_cohorts` members by term and gender, with each cohort's total size."""
    return (
        cohorts.join(patients, "patient")
        .groupBy("term", "gender")
        .agg(F.count("*").alias("patient_count"))
        .withColumn(
            "cohort_size", F.sum("patient_count").over(Window.partitionBy("term"))
        )
    )


def gender_count_aggregates() -> list[Column]:
    """Return the patient count aggregates ``n, n_male, n_female, n_unknown``."""
    gender_counts = [
        F.count_if(F.col("gender") == gender).alias(f"n_{gender}") for gender in GENDERS
    ]
    return [F.count("*").alias("n"), *gender_counts]


def cohort_sizes(records: Records, terms: Sequence[str]) -> DataFrame:
    """Return the `gender_count_aggregates` per ``term``, with zeros if no patient matches."""
    members = condition_cohorts(records, terms).join(records.patients, "patient")
    terms_df = create_literal_df(
        members.sparkSession, zip(dict.fromkeys(terms)), "term string"
    )
    return terms_df.join(
        members.groupBy("term").agg(*gender_count_aggregates()), "term", "left"
    ).fillna(0)


def restrict_to_cohort(
    df: DataFrame, cohort: DataFrame, key: str = "patient"
) -> DataFrame:
    """Filter ``df`` to the rows of cohort members, leaving its columns unchanged.

    Integer member ids are materialized as one bitmask per block of 64 ids. This lets Spark
    broadcast even a large cohort and avoid shuffling ``df``.
    """
    members = cohort.select(key)
    key_types = [side.select(key).schema[0].dataType for side in (df, members)]
    if not all(isinstance(key_type, IntegralType) for key_type in key_types):
        return lookup(df, members, key, "left_semi").select(*df.columns)
    long_key = F.col(key).cast("long")
    block = F.shiftright(long_key, 6).alias("_block")
    bit_index = long_key.bitwiseAND(63).cast("int")
    mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_mask")
    masks = materialize(
        members.groupBy(block).agg(mask), compression=HIGH_COMPRESSION_CODEC
    )
    with_masks = lookup(df.select("*", block), masks, "_block")
    return with_masks.filter(F.bit_get("_mask", bit_index) == 1).select(*df.columns)


def summarize_matches(
    records: Records, matches: DataFrame, by_unit: bool = False
) -> DataFrame:
    """Compute the count, mean, range and unit of the measurements for each ``term``.

    A value counts once per ``term, code`` row in ``matches``. Measurements are pre-aggregated by
    code before the join to the terms, so a single scan serves any number of terms.
    """
    measurements = (
        records.all_events(MEASUREMENT)
        .join(matches, "code", "left_semi")
        .filter(F.col("value_as_number").isNotNull())
    )
    code_stats = (
        records.known(measurements)
        .groupBy("code", "unit")
        .agg(
            F.count("*").alias("n"),
            F.sum("value_as_number").alias("sum"),
            F.min("value_as_number").alias("min_value"),
            F.max("value_as_number").alias("max_value"),
        )
    )
    mean = F.sum("sum") / F.sum("n")
    return (
        code_stats.join(matches, "code")
        .groupBy("term", (F.col("unit") if by_unit else F.lit("")).alias("pool"))
        .agg(
            F.sum("n").alias("n"),
            mean.alias("mean_exact"),
            F.bround(mean, 2).alias("mean"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.coalesce(F.min(F.nullif("unit", F.lit(""))), F.min("unit")).alias("unit"),
        )
        .drop("pool")
    )


def measurement_summary(
    records: Records,
    terms: Sequence[str],
    distinct_codes: bool = False,
    by_unit: bool = False,
) -> DataFrame:
    """Summarize the measurements whose label matches each term; ``n`` is 0 if none match.

    A code with two matching labels counts twice unless ``distinct_codes`` is set. Unless
    ``by_unit`` is set, values are aggregated across units and only one unit is reported.
    """
    matches = match_labels(records.labels(MEASUREMENT), terms).select("term", "code")
    if distinct_codes:
        matches = matches.distinct()
    terms_df = create_literal_df(
        matches.sparkSession, zip(dict.fromkeys(terms)), "term string"
    )
    summaries = terms_df.join(
        summarize_matches(records, matches, by_unit), "term", "left"
    )
    return summaries.fillna({"n": 0})
