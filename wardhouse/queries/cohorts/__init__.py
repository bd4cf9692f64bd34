"""Exact and approximate cohort queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.model import CONDITION
from wardhouse.operators import cohorts, estimates, labels, measurements
from wardhouse.operators.cdm import DerivedCdm
from wardhouse.plans.cohorts import process_requests, extract_cohort
from wardhouse.queries.inputs import STUDY_TERM, load_raw_records
from wardhouse.records import RawRecords
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import open_tables
from wardhouse.sources.tables import Tables

CONDITION_TERMS = (
    "lung cancer",
    "diabetes",
    "d_abet",
    "stubborn%gum",
    "ÉRUPTIVE",
    "breast cancer",
)
MEASUREMENT_TERMS = ("Hemoglobin A1c", "Body Height", "weight", "shoe size")
OVERLAP_TERMS = (
    "anemia",
    "asthma",
    "diabetes",
    "heart",
    "hypertension",
    "kidney",
    "lung cancer",
    "mood",
)


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients, including deceased ones."""
    return cohorts.total_patients(load_raw_records(spark, data_dir))


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the condition codes and labels that each search term matches, for review before use."""
    return labels.match_labels(
        load_raw_records(spark, data_dir).labels(CONDITION), CONDITION_TERMS
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten condition labels by distinct patient count."""
    return cohorts.condition_prevalence(load_raw_records(spark, data_dir))


def condition_prevalence_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows 41 to 65 of the 100 most frequent conditions."""
    ranking = cohorts.condition_ranking(load_raw_records(spark, data_dir), top_n=100)
    return cohorts.paginate(ranking, offset=40, limit=25)


def _get_cohort_persons(raw: Tables, cdm: DerivedCdm) -> DataFrame:
    members = cohorts.condition_cohort(RawRecords(raw), STUDY_TERM)
    persons = (
        cdm["person"]
        .select("person_id", "person_source_value")
        .toDF("person_id", "patient")
    )
    return cohorts.restrict_to_cohort(persons, members)


def condition_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons ever diagnosed with diabetes, with their warehouse and source IDs."""
    raw = open_tables(spark, data_dir)
    return _get_cohort_persons(raw, DerivedCdm(raw))


def cohort_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each search term's cohort by gender."""
    records = load_raw_records(spark, data_dir)
    members = cohorts.condition_cohorts(records, CONDITION_TERMS)
    return cohorts.cohort_by_gender(members, records.patients)


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, range and unit of the measurements matching each search term."""
    return cohorts.measurement_summary(
        load_raw_records(spark, data_dir), MEASUREMENT_TERMS
    )


def measurement_summary_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics per measurement code and unit."""
    return measurements.measurement_summary_by_unit(load_raw_records(spark, data_dir))


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diabetes cohort's nine CDM tables to a study directory and return row counts."""
    raw = open_tables(spark, data_dir)
    cdm = DerivedCdm(raw)
    members = _get_cohort_persons(raw, cdm)
    return extract_cohort(cdm.prepare(), members, scratch_path(spark, "study")).report


def run_cohort_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and audit every request in ``cohort_requests``."""
    tables = open_tables(spark, data_dir)
    output_path = scratch_path(spark, "answers")
    return process_requests(
        RawRecords(tables), tables["cohort_requests"], output_path
    ).report


def approx_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count per condition label."""
    return estimates.approx_condition_prevalence(load_raw_records(spark, data_dir))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal range and quartiles per measurement code and unit."""
    return estimates.approx_measurement_quantiles(load_raw_records(spark, data_dir))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active patients per care site, monthly and over the trailing year."""
    return estimates.approx_active_patients(load_raw_records(spark, data_dir))


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise union and intersection sizes of eight condition cohorts."""
    return estimates.approx_cohort_overlap(
        load_raw_records(spark, data_dir), OVERLAP_TERMS
    )
