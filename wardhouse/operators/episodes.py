"""Episodes of care: eras, readmissions and linking measurements to visits by date.

Rows are pre-aggregated to one per patient and day before any window function runs. This bounds
window partition size by the number of calendar days, even for heavily skewed patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.model import CONDITION, DRUG, INPATIENT, MEASUREMENT, Domain
from wardhouse.operators.relational import lookup
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize

# Sizes of the nested date buckets used by `_find_covering_visits`. The last exceeds the supported
# date range, so no visit can fill a bucket of that size.
_BUCKET_SIZES_DAYS = (1, 32, 1024, 32768, 2**23)


def assign_episodes(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Assign an ``episode`` number to each ``start, end`` interval; starts must be unique per key.

    ``reach`` is the maximum end of all preceding intervals. An interval that starts more than
    ``max_gap`` after ``reach`` begins a new episode.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    episode_number = F.count_if(F.col("start") > F.col("reach") + max_gap).over(window)
    return intervals.withColumn("reach", prev_max_end).withColumn(
        "episode", episode_number
    )


def _build_eras(
    records: Records, domain: Domain, max_gap_days: int, count_col: str
) -> DataFrame:
    daily_intervals = (
        records.all_events(domain)
        .groupBy("patient", "code", F.col("start_date").alias("start"))
        .agg(
            F.max(F.greatest("start_date", "end_date")).alias("end"),
            F.count("*").alias("count"),
        )
        .dropna(subset=["code", "start"])
    )
    first_uncovered_day = F.greatest("start", F.date_add("reach", 1))
    newly_covered_days = F.greatest(
        F.datediff("end", first_uncovered_day) + 1, F.lit(0)
    )
    max_gap = F.expr(f"INTERVAL {max_gap_days:d} DAYS")
    return (
        assign_episodes(records.known(daily_intervals), ["patient", "code"], max_gap)
        .groupBy("patient", "code", "episode")
        .agg(
            F.min("start").alias("era_start"),
            F.max("end").alias("era_end"),
            F.sum("count").alias(count_col),
            F.sum(newly_covered_days).cast("int").alias("covered_days"),
        )
        .drop("episode")
    )


def condition_eras(records: Records, max_gap_days: int = 30) -> DataFrame:
    """Merge each patient's records of a condition into eras, allowing ``max_gap_days`` gaps."""
    return _build_eras(records, CONDITION, max_gap_days, "record_count").drop(
        "covered_days"
    )


def drug_eras(records: Records, max_gap_days: int = 30) -> DataFrame:
    """Merge each patient's exposures to a drug into eras, with uncovered days as ``gap_days``."""
    gap_days = F.datediff("era_end", "era_start") + 1 - F.col("covered_days")
    return _build_eras(records, DRUG, max_gap_days, "exposure_count").withColumn(
        "gap_days", gap_days
    )


def readmissions(records: Records, within_days: int = 30) -> DataFrame:
    """Return each inpatient stay with the first admission strictly after its discharge.

    A stay that ends before it starts is treated as discharged on its start date. Overlapping stays
    and transfers on the day of discharge are not readmissions.
    """
    stays = (
        records.all_visits()
        .filter(
            (F.col("visit_concept_id") == INPATIENT) & F.col("start_date").isNotNull()
        )
        .select(
            "encounter",
            "patient",
            F.col("start_date").alias("admission_date"),
            F.greatest("start_date", "end_date").alias("discharge_date"),
        )
    )
    patient_days = (
        stays.withColumn("day", F.explode(F.array("admission_date", "discharge_date")))
        .groupBy("patient", "day")
        .agg(F.bool_or(F.col("day") == F.col("admission_date")).alias("admitted"))
    )
    later_days_window = (
        Window.partitionBy("patient")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_admissions = records.known(patient_days).select(
        "patient",
        F.col("day").alias("discharge_date"),
        F.min(F.when(F.col("admitted"), F.col("day")))
        .over(later_days_window)
        .alias("next_admission_date"),
    )
    is_readmitted = F.datediff("next_admission_date", "discharge_date") <= within_days
    return lookup(stays, next_admissions, ["patient", "discharge_date"]).select(
        *stays.columns,
        "next_admission_date",
        F.coalesce(is_readmitted, F.lit(False)).alias("readmitted"),
    )


def link_measurements_to_visits(records: Records) -> DataFrame:
    """Link each measurement without a visit to the patient's latest-starting visit covering it."""
    unlinked = materialize(
        records.all_events(MEASUREMENT)
        .join(records.visits().select("encounter"), "encounter", "left_anti")
        .select("patient", "code", F.col("start_date").alias("day"))
    )
    covering_visits = _find_covering_visits(
        unlinked.select("patient", "day").distinct(), records.all_visits()
    )
    return (
        lookup(records.known(unlinked), covering_visits, ["patient", "day"], "left")
        .select("patient", "code", "day", "encounter")
        .toDF("patient", "code", "measurement_date", "linked_encounter")
    )


def _find_covering_visits(patient_days: DataFrame, visits: DataFrame) -> DataFrame:
    """Find the ``encounter`` covering each ``patient, day``: latest start first, then lowest id.

    A range join is quadratic per patient, and exploding visits into days fails on end dates in the
    year 9999. Instead, each visit is decomposed into a few aligned buckets, the best visit is kept
    per bucket, and each day is equi-joined to the one bucket of each size that contains it.
    """
    intervals = visits.filter(F.col("start_date") <= F.col("end_date")).select(
        "patient",
        F.unix_date("start_date").alias("first"),
        (F.unix_date("end_date") + 1).alias("beyond"),
        F.struct((-F.unix_date("start_date")).alias("age"), "encounter").alias("visit"),
    )
    bucket_sizes = F.lit(list(_BUCKET_SIZES_DAYS[:-1]))
    levels = F.inline(
        F.arrays_zip(bucket_sizes, F.lit(list(_BUCKET_SIZES_DAYS[1:])))
    ).alias("length", "longer")
    best_per_bucket = (
        intervals.select("*", levels)
        .filter(F.col("beyond") - F.col("first") >= F.col("length"))
        .withColumn("block", F.explode(_interval_buckets()))
        .groupBy("patient", "length", "block")
        .agg(F.min("visit").alias("visit"))
    )
    return (
        patient_days.withColumn("length", F.explode(bucket_sizes))
        .withColumn("block", F.floor(F.unix_date("day") / F.col("length")))
        .join(best_per_bucket, ["patient", "length", "block"])
        .groupBy("patient", "day")
        .agg(F.min("visit")["encounter"].alias("encounter"))
    )


def _interval_buckets() -> Column:
    """Return the indices of the ``length``-day buckets contained in ``[first, beyond)``.

    Buckets covered by a fully contained ``longer``-day bucket are excluded.
    """

    def full_bucket_bounds(bucket_size: Column) -> tuple[Column, Column]:
        return F.ceil(F.col("first") / bucket_size), F.floor(
            F.col("beyond") / bucket_size
        )

    def index_range(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    start, stop = full_bucket_bounds(F.col("length"))
    ratio = F.expr("longer DIV length")
    inner_start, inner_stop = (
        bound * ratio for bound in full_bucket_bounds(F.col("longer"))
    )
    edge_buckets = F.concat(
        index_range(start, inner_start), index_range(inner_stop, stop)
    )
    return F.when(inner_start < inner_stop, edge_buckets).otherwise(
        index_range(start, stop)
    )
