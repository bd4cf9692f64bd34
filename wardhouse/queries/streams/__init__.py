"""Queries that run the streaming jobs over the files currently in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import Store
from wardhouse.streaming.feeds import StoreSink
from wardhouse.streaming.jobs import STREAM_JOBS


def _run_stream_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    return STREAM_JOBS[job_name].catch_up(
        data_dir, StoreSink(Store(spark, scratch_path(spark, job_name)))
    )


def stream_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the measurement table by appending from the observation stream."""
    df = _run_stream_job(spark, data_dir, "measurements")
    return df.drop("measurement_concept_id", "measurement_type_concept_id")


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest vital signs. Late-arriving older readings are ignored."""
    return _run_stream_job(spark, data_dir, "latest_vitals")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of quality issues in the observation stream, by observation month."""
    return _run_stream_job(spark, data_dir, "quality_monitor")


def stream_observation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each patient's observation period from the encounter stream."""
    return _run_stream_job(spark, data_dir, "observation_periods")


def stream_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly visits per care site and visit type from the encounter stream."""
    return _run_stream_job(spark, data_dir, "visit_counts")


def stream_condition_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the condition and encounter streams, regardless of arrival order."""
    return _run_stream_job(spark, data_dir, "condition_visits")


def stream_distinct_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the medication stream by dropping redelivered rows."""
    return _run_stream_job(spark, data_dir, "distinct_medications")


def stream_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the cohort request log."""
    return _run_stream_job(spark, data_dir, "request_audit")
