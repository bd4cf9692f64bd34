"""Streaming jobs for the encounters feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.text import null_to_empty
from wardhouse.model import CONDITION, EMERGENCY, INPATIENT, OUTPATIENT
from wardhouse.operators.relational import union_all
from wardhouse.operators.staging import parse_encounters, parse_events
from wardhouse.records import aggregate_visit_spans
from wardhouse.sources.merged import sum_table, upsert_table
from wardhouse.sources.store import Revision
from wardhouse.streaming.feeds import PatientsLoader, StoreSink

OBSERVATION_PERIODS = upsert_table("observation_periods", ["patient"], ["visit_count"])
WEEKLY_VISITS = sum_table("weekly_visits", ["week_start", "organization"])
CONDITION_VISITS = "condition_visits"
_PENDING_CONDITIONS = "waiting_conditions"


def stream_observation_periods(
    encounters: DataFrame, patients: PatientsLoader, sink: StoreSink
) -> StreamingQuery:
    """Upsert each known patient's visit date range into `OBSERVATION_PERIODS`."""

    def upsert_batch(revision: Revision, updates_df: DataFrame) -> None:
        OBSERVATION_PERIODS.add(
            revision, updates_df.join(patients(revision), "patient")
        )

    visit_spans = aggregate_visit_spans(parse_encounters(encounters))
    return sink.start(
        OBSERVATION_PERIODS.name, visit_spans, upsert_batch, stateful=True
    )


def weekly_visit_counts(visits: DataFrame) -> DataFrame:
    """Count visits per week and care site, in total and by visit type.

    Weeks start on Monday. Visits without a start date are excluded.
    """
    visit_types = {
        "inpatient": INPATIENT,
        "emergency": EMERGENCY,
        "outpatient": OUTPATIENT,
    }
    return (
        visits.dropna(subset="start_date")
        .groupBy(
            F.trunc("start_date", "week").alias("week_start"),
            null_to_empty("organization").alias("organization"),
        )
        .agg(
            F.count("*").alias("visit_count"),
            *[
                F.count_if(F.col("visit_concept_id") == concept_id).alias(
                    f"{visit_type}_count"
                )
                for visit_type, concept_id in visit_types.items()
            ],
        )
    )


def stream_visit_counts(
    encounters: DataFrame, patients: PatientsLoader, sink: StoreSink
) -> StreamingQuery:
    """Add each micro-batch's `weekly_visit_counts` for known patients to `WEEKLY_VISITS`."""

    def add_batch_counts(revision: Revision, batch_df: DataFrame) -> None:
        WEEKLY_VISITS.add(
            revision, weekly_visit_counts(batch_df.join(patients(revision), "patient"))
        )

    columns = ["patient", "start_date", "organization", "visit_concept_id"]
    return sink.start(
        WEEKLY_VISITS.name,
        parse_encounters(encounters).select(*columns),
        add_batch_counts,
    )


def stream_condition_visits(
    conditions: DataFrame, encounters: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Append each condition to `CONDITION_VISITS` once both it and its encounter have arrived.

    Without a watermark, a stream-stream join would keep both sides in state indefinitely and send
    all conditions of an encounter to a single task. Because each encounter arrives only once, it is
    enough to retain the encounters and the unmatched conditions. The encounters are held in the
    state of a streaming aggregation, which looks up only the keys referenced by each micro-batch.
    """
    diagnoses = parse_events(CONDITION, conditions).select(
        "patient",
        "encounter",
        "code",
        F.col("start_date").alias("condition_start_date"),
    )
    visit_struct = F.struct("visit_concept_id", "start_date", "patient").alias("visit")
    visits = parse_encounters(encounters).select("encounter", visit_struct)
    referenced_visits = (
        union_all([visits, diagnoses.select("encounter")])
        .groupBy("encounter")
        .agg(F.max("visit").alias("visit"))
        .filter(F.isnotnull("visit"))
    )
    is_same_patient = F.coalesce(
        F.col("patient") == F.col("visit.patient"), F.lit(False)
    )

    def join_conditions_to_visits(revision: Revision, batch_df: DataFrame) -> None:
        batch_visits = batch_df.filter(F.isnotnull("visit")).select(
            "encounter", "visit"
        )
        pending_df = batch_df.filter(F.isnull("visit")).select(*diagnoses.columns)
        if _PENDING_CONDITIONS in revision.tables:
            pending_df = pending_df.unionByName(revision.tables[_PENDING_CONDITIONS])
        matched_df = pending_df.join(batch_visits, "encounter").select(
            *diagnoses.columns,
            F.col("visit.start_date").alias("visit_start_date"),
            "visit.visit_concept_id",
            is_same_patient.alias("same_patient"),
        )
        revision.append(CONDITION_VISITS, matched_df)
        revision.save(
            _PENDING_CONDITIONS, pending_df.join(batch_visits, "encounter", "left_anti")
        )

    combined_df = union_all([diagnoses.dropna(subset="encounter"), referenced_visits])
    return sink.start(
        CONDITION_VISITS, combined_df, join_conditions_to_visits, stateful=True
    )
