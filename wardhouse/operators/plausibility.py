"""Plausibility checks that report invalid records for correction in the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.concepts import is_invalid_vital_sign
from wardhouse.functions.counting import total
from wardhouse.functions.parsing import day
from wardhouse.model import CONDITION, MEASUREMENT, RAW_EVENT_TIMES, raw_table_name
from wardhouse.operators.relational import union_all
from wardhouse.records import RawRecords, Records, aggregate_visit_spans
from wardhouse.sources.tables import Tables


def coherence_violations(records: Records) -> DataFrame:
    """Find deaths before birth, end dates before start dates, and non-positive vital signs."""
    ends_before_start = F.col("end_date") < F.col("start_date")
    code = F.col("code").alias("item")
    lifespans = records.patients.select("patient", "birth_date", "death_date")
    violations_by_check = {
        "death_after_birth": lifespans.toDF("patient", "start_date", "end_date").filter(
            ends_before_start
        ),
        "visit_end_after_start": records.all_visits()
        .filter(ends_before_start)
        .selectExpr("patient", "string(encounter) AS item", "start_date", "end_date"),
        "condition_end_after_start": records.all_events(CONDITION)
        .filter(ends_before_start)
        .select("patient", code, "start_date", "end_date"),
        "measurement_positive_value": records.all_events(MEASUREMENT)
        .filter(is_invalid_vital_sign("code", "value_as_number"))
        .select("patient", code, "start_date", "value_as_number"),
    }
    violations = union_all(
        df.withColumn("check_name", F.lit(name))
        for name, df in violations_by_check.items()
    )
    return records.known(violations).select(
        "check_name", "patient", "item", "start_date", "end_date", "value_as_number"
    )


def events_outside_life(raw: Tables) -> DataFrame:
    """Count events before birth, after death or outside observation, per raw table and patient."""
    records = RawRecords(raw)
    daily_counts = (
        union_all(
            raw[table]
            .select(F.lit(raw_table_name(table)), "patient", day(time_col))
            .toDF("source_table", "patient", "day")
            for table, time_col in RAW_EVENT_TIMES.items()
        )
        .groupBy("source_table", "patient", "day")
        .count()
    )
    patient_spans = records.patients.join(
        aggregate_visit_spans(records.all_visits()), "patient", "left"
    )
    event_day = F.col("day")
    in_period = event_day.between(
        F.col("period_start"), F.col("period_end")
    ).eqNullSafe(True)
    return (
        daily_counts.join(patient_spans, "patient")
        .groupBy("source_table", "patient")
        .agg(
            total("count", event_day < F.col("birth_date")).alias("before_birth"),
            total("count", event_day > F.col("death_date")).alias("after_death"),
            total("count", event_day.isNotNull() & ~in_period).alias("outside_period"),
        )
        .filter(F.greatest("before_birth", "after_death", "outside_period") > 0)
    )
