"""Streaming jobs for the observations feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.concepts import is_invalid_vital_sign, is_numeric_type
from wardhouse.functions.counting import total
from wardhouse.functions.parsing import day, is_finite, parse_number
from wardhouse.functions.text import null_to_empty
from wardhouse.model import MEASUREMENT, VITAL_SIGNS
from wardhouse.operators.cdm import build_cdm_events
from wardhouse.operators.staging import parse_events
from wardhouse.sources.merged import sum_table, upsert_table
from wardhouse.sources.store import Revision
from wardhouse.streaming.feeds import PatientsLoader, StoreSink, filter_by_batch_keys

LATEST_VITALS = upsert_table("latest_vitals", ["patient", "code"], ["reading_count"])
FEED_QUALITY = sum_table("observation_feed_quality", ["event_month"])
_LAST_MEASUREMENT_ID = "last_measurement_id"


def stream_measurements(
    observations: DataFrame, ids: Callable[[Revision], list[DataFrame]], sink: StoreSink
) -> StreamingQuery:
    """Append incoming measurements to the ``measurement`` table, continuing its id sequence.

    ``ids`` loads the current person and visit id mappings for each micro-batch.
    """

    def get_max_id(df: DataFrame | None) -> int:
        return 0 if df is None else df.agg(F.max("measurement_id")).first()[0] or 0

    def append_batch(revision: Revision, batch_df: DataFrame) -> None:
        id_offset = revision.notes.get(_LAST_MEASUREMENT_ID) or get_max_id(
            revision.tables.get(MEASUREMENT.table)
        )
        persons, visits = ids(revision)
        linked_visits = filter_by_batch_keys(
            batch_df, "encounter", visits, "visit_source_id"
        )
        measurements = build_cdm_events(
            MEASUREMENT, batch_df, persons, linked_visits, id_offset
        )
        revision.notes[_LAST_MEASUREMENT_ID] = (
            id_offset + revision.append(MEASUREMENT.table, measurements).count()
        )

    numeric_observations = observations.filter(is_numeric_type("type")).drop(
        "description"
    )
    return sink.start("measurements", numeric_observations, append_batch)


def stream_latest_vitals(
    observations: DataFrame, patients: PatientsLoader, sink: StoreSink
) -> StreamingQuery:
    """Upsert the latest valid reading per known patient and vital sign into `LATEST_VITALS`."""
    value = F.col("value_as_number")
    readings = parse_events(
        MEASUREMENT, observations, F.col("date").alias("measured_at")
    ).filter(
        F.col("code").isin(*VITAL_SIGNS)
        & F.col("start_date").isNotNull()
        & is_finite(value)
        & (value > 0)
    )
    latest_reading = F.max(
        F.struct("measured_at", value, null_to_empty("unit").alias("unit"))
    )
    vitals = (
        readings.groupBy("patient", "code")
        .agg(latest_reading.alias("newest"), F.count("*").alias("reading_count"))
        .select("patient", "code", "newest.*", "reading_count")
    )

    def upsert_batch(revision: Revision, updates_df: DataFrame) -> None:
        LATEST_VITALS.add(revision, updates_df.join(patients(revision), "patient"))

    return sink.start(LATEST_VITALS.name, vitals, upsert_batch, stateful=True)


def count_feed_defects(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Count raw observations per ``event_month``, in total and by type of data quality defect."""
    is_numeric = is_numeric_type("type")
    value = parse_number("value")
    count_predicates = {
        "row_count": F.lit(True),
        "null_types": F.isnull("type"),
        "unreadable_values": is_numeric & value.isNull(),
        "nonpositive_vitals": is_numeric & is_invalid_vital_sign("code", value),
    }
    month = F.when(day("date").isNull(), "unknown").otherwise(F.substring("date", 1, 7))
    row_count, *defect_counts = (total(name).alias(name) for name in count_predicates)
    return (
        observations.groupBy(month.alias("event_month"), "patient")
        .agg(
            *[
                F.count_if(predicate).alias(name)
                for name, predicate in count_predicates.items()
            ]
        )
        .join(patients.withColumn("known", F.lit(True)), "patient", "left")
        .groupBy("event_month")
        .agg(
            row_count,
            total("row_count", F.isnull("known")).alias("unknown_patients"),
            *defect_counts,
        )
    )


def stream_quality_monitor(
    observations: DataFrame, patients: PatientsLoader, sink: StoreSink
) -> StreamingQuery:
    """Add each micro-batch's `count_feed_defects` to the running totals in `FEED_QUALITY`."""

    def add_batch_counts(revision: Revision, batch_df: DataFrame) -> None:
        batch_patients = filter_by_batch_keys(
            batch_df, "patient", patients(revision), "patient"
        )
        FEED_QUALITY.add(revision, count_feed_defects(batch_df, batch_patients))

    projected_df = observations.select("date", "patient", "code", "value", "type")
    return sink.start(FEED_QUALITY.name, projected_df, add_batch_counts)
