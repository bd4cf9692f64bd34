"""Data quality queries for the raw export and the warehouse built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.model import DRUG
from wardhouse.operators import measurements, plausibility, profiling
from wardhouse.operators.cdm import DerivedCdm, build_cdm_without_keys
from wardhouse.operators.vocabulary import CONCEPT_COLUMNS
from wardhouse.plans.partner import read_raw_tables
from wardhouse.queries.inputs import (
    load_partner_files,
    load_raw_records,
    build_scratch_warehouse,
)
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import open_tables

_CHECKED_TABLES = [*CONCEPT_COLUMNS, "death"]


def coherence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deaths before birth, end dates before start dates and implausible vital signs."""
    return plausibility.coherence_violations(load_raw_records(spark, data_dir))


def events_outside_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's events before birth, after death or outside the observation period."""
    return plausibility.events_outside_life(open_tables(spark, data_dir))


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values more than four standard deviations from the mean for their code and unit."""
    return measurements.measurement_outliers(load_raw_records(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, padding, distinct values and lengths."""
    return profiling.raw_column_profile(open_tables(spark, data_dir))


def raw_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw events with duplicate keys, either exact duplicates or conflicting versions."""
    return profiling.raw_repeated_keys(open_tables(spark, data_dir))


def raw_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coded raw values that the build does not recognise."""
    return profiling.raw_unexpected_values(open_tables(spark, data_dir))


def raw_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned patient and encounter IDs, and references to another patient's encounter."""
    return profiling.raw_broken_references(open_tables(spark, data_dir))


def raw_malformed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-empty, unparseable dates per column in the raw tables and the partner export."""
    tables = open_tables(spark, data_dir)
    sources = {"raw": tables, "partner": read_raw_tables(load_partner_files(tables))}
    return profiling.raw_malformed_dates(sources)
