"""Observational study operators for a cohort of ``patient, index_date`` rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.model import CONDITION, DRUG, PROCEDURE
from wardhouse.operators.numbering import assign_ordered_ids
from wardhouse.operators.relational import lookup, union_all
from wardhouse.records import Records, aggregate_visit_spans
from wardhouse.sources.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class InclusionRule:
    """Retains members with at least one ``patient, day`` row in ``evidence`` meeting ``condition``."""

    evidence: DataFrame
    condition: Column


def min_age_rule(records: Records, min_age: int) -> InclusionRule:
    """Require the index year to be at least ``min_age`` years after the birth year."""
    birth_dates = records.patients.select("patient", F.col("birth_date").alias("day"))
    return InclusionRule(birth_dates, F.year("index_date") - F.year("day") >= min_age)


def has_event_rule(
    events: DataFrame, min_offset: int | None, max_offset: int
) -> InclusionRule:
    """Require an event starting within the day offsets from the index date; None is unbounded."""
    offset = F.datediff("day", "index_date")
    condition = (
        offset <= max_offset
        if min_offset is None
        else offset.between(min_offset, max_offset)
    )
    return InclusionRule(
        events.select("patient", F.col("start_date").alias("day")), condition
    )


def cohort_attrition(
    records: Records, cohort: DataFrame, rules: Sequence[InclusionRule]
) -> DataFrame:
    """Count attrition per ``step``: 1 all patients, 2 members with an index date, then each rule."""
    initial_cohort = materialize(cohort.dropna(subset="index_date"))
    passed_step_dfs = [
        records.patients.select("patient", F.lit(1).alias("step")),
        initial_cohort.select("patient", F.lit(2).alias("step")),
        *[
            lookup(rule.evidence, initial_cohort, "patient")
            .filter(rule.condition)
            .select("patient", F.lit(step).alias("step"))
            for step, rule in enumerate(rules, start=3)
        ],
    ]
    steps = range(1, len(passed_step_dfs) + 1)
    failed_steps = F.array_except(
        F.lit([*steps, len(steps) + 1]), F.collect_set("step")
    )
    first_failed_step = F.col("first_missed")
    step_counts = [
        F.struct(
            F.lit(step).alias("step"),
            F.count_if(first_failed_step > step).alias("remaining"),
            F.count_if(first_failed_step == step).alias("removed"),
        )
        for step in steps
    ]
    return (
        union_all(passed_step_dfs)
        .groupBy("patient")
        .agg(F.array_min(failed_steps).alias("first_missed"))
        .agg(F.array(*step_counts).alias("tallies"))
        .select(F.inline("tallies"))
    )


def cohort_baseline_measurements(
    records: Records, cohort: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return each member's latest value per code and unit up to the index date; ties take the max."""
    return (
        lookup(records.all_readings(), materialize(cohort), "patient")
        .filter(F.datediff("index_date", "start_date").between(0, lookback_days))
        .groupBy("patient", "code", "unit", "index_date")
        .agg(F.max(F.struct("start_date", "value_as_number")).alias("last"))
        .select("patient", "code", "unit", "index_date", "last.*")
        .withColumnRenamed("start_date", "measurement_date")
    )


def with_membership(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add an ``is_member`` flag indicating whether each row's patient is in the cohort."""
    members = cohort.select("patient", F.lit(True).alias("is_member"))
    return df.join(members, "patient", "left").fillna({"is_member": False})


def cohort_characterisation(records: Records, cohort: DataFrame) -> DataFrame:
    """Compare member and non-member prevalence of each condition, drug and procedure code."""
    members, member_total = materialize_and_count(
        cohort.select("patient"), F.count("*")
    )
    non_member_total = records.patients.count() - member_total
    p1 = F.col("member_share")
    p2 = F.col("other_share")
    return (
        with_membership(records.histories(CONDITION, DRUG, PROCEDURE), members)
        .groupBy("domain", "code")
        .agg(
            F.count_if("is_member").alias("member_count"),
            F.count_if(~F.col("is_member")).alias("other_count"),
        )
        .withColumn("member_share", F.try_divide("member_count", F.lit(member_total)))
        .withColumn("other_share", F.try_divide("other_count", F.lit(non_member_total)))
        .withColumn(
            "std_difference",
            F.try_divide(p1 - p2, F.sqrt((p1 * (1 - p1) + p2 * (1 - p2)) / 2)),
        )
    )


def cohort_matched_controls(records: Records, cohort: DataFrame) -> DataFrame:
    """Match members 1:1 to non-member controls on gender and birth year, without replacement.

    Within each stratum, both groups are ordered by a hash of the patient ID and paired by rank.
    Members get a null control once the stratum's non-members are exhausted. Ranks come from a
    single distributed sort, so strata can be arbitrarily large.
    """
    strata_cols = ["gender", "birth_year"]
    patients = records.patients.dropna(subset="birth_date").select(
        "patient", "gender", F.year("birth_date").alias("birth_year")
    )
    ranked = assign_ordered_ids(
        with_membership(patients, cohort).withColumn("draw", F.xxhash64("patient")),
        [*strata_cols, "is_member", "draw", "patient"],
        "place",
    )
    is_member = F.col("is_member")
    strata_counts = ranked.groupBy(*strata_cols).agg(
        F.count_if(is_member).alias("members"), F.count_if(~is_member).alias("others")
    )
    # Non-members sort just before members in a stratum, so the control is at ``place - others``.
    controls = ranked.filter(~is_member).select(
        *strata_cols, "place", F.col("patient").alias("control")
    )
    return (
        lookup(ranked.filter(is_member), strata_counts, strata_cols)
        .withColumn("place", F.col("place") - F.col("others"))
        .join(controls, [*strata_cols, "place"], "left")
        .select(
            "patient",
            *strata_cols,
            F.least("members", "others").alias("stratum_pairs"),
            "control",
        )
    )


def cohort_survival(records: Records, cohort: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival by gender, censoring survivors at their last visit."""
    follow_up_days = F.datediff(F.coalesce("death_date", "period_end"), "index_date")
    exit_counts = (
        cohort.join(records.patients, "patient")
        .join(aggregate_visit_spans(records.all_visits()), "patient", "left")
        .filter(follow_up_days >= 0)
        .groupBy("gender", follow_up_days.alias("follow_up_days"))
        .agg(F.count("*").alias("leaving"), F.count("death_date").alias("deaths"))
    )
    # The window input has one row per gender and follow-up duration, regardless of cohort size.
    window = Window.partitionBy("gender")
    conditional_survival = 1 - F.col("deaths") / F.col("at_risk")
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("follow_up_days")))
        )
        .filter(F.col("deaths") > 0)
        .select("gender", "follow_up_days", "at_risk", "deaths")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(window.orderBy("follow_up_days")),
        )
    )
