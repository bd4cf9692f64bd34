"""Derived research tables and an example study of a diabetes cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model import BODY_MASS_INDEX, DRUG, HEART_RATE
from wardhouse.operators import (
    episodes,
    measurements,
    patient_models,
    population,
    studies,
)
from wardhouse.operators.cohorts import condition_cohort
from wardhouse.plans.readmission import score_stays, train_readmission_model
from wardhouse.queries.inputs import STUDY_TERM, STUDY_YEAR, load_raw_records
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize, scratch_path

# Source codes for glycated hemoglobin and blood pressure.
HEMOGLOBIN_A1C = "700105-4"
BLOOD_PRESSURE = "700101-3"
PHENOTYPE_FEATURES = {
    "bmi": BODY_MASS_INDEX,
    "heart_rate": HEART_RATE,
    "blood_pressure": BLOOD_PRESSURE,
}
# The one-month gap ensures that every training outcome is known before scoring starts.
TRAINING_CUTOFF_DATE = date(2021, 12, 1)
SCORING_START_DATE = date(2022, 1, 1)


def link_measurements_to_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each measurement that the build leaves unlinked to a visit covering its date."""
    return episodes.link_measurements_to_visits(load_raw_records(spark, data_dir))


def condition_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build eras per patient and condition, merging across gaps of up to 30 days."""
    return episodes.condition_eras(load_raw_records(spark, data_dir))


def drug_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build eras per patient and drug, merging across gaps of up to 30 days."""
    return episodes.drug_eras(load_raw_records(spark, data_dir))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inpatient stays, flagging those followed by a readmission within 30 days."""
    return episodes.readmissions(load_raw_records(spark, data_dir)).drop(
        "admission_date"
    )


def condition_prevalence_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each condition code by gender and birth decade, with subtotals."""
    return population.condition_prevalence_strata(load_raw_records(spark, data_dir))


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's annual first diagnoses per 1,000 person-years at risk."""
    return population.condition_incidence(load_raw_records(spark, data_dir))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring condition pairs and their lift over chance."""
    return population.comorbidity_pairs(load_raw_records(spark, data_dir))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all domains into one summary row per person."""
    return population.patient_summary(load_raw_records(spark, data_dir), STUDY_YEAR)


def treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug sequences that patients follow for each treated condition."""
    return population.treatment_pathways(load_raw_records(spark, data_dir))


def measurement_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of value on age for each measurement code and unit."""
    return measurements.measurement_age_model(load_raw_records(spark, data_dir))


def _load_study_cohort(spark: SparkSession, data_dir: str) -> tuple[Records, DataFrame]:
    records = load_raw_records(spark, data_dir)
    return records, condition_cohort(records, STUDY_TERM)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attrition to adults with a year of history, early treatment and an elevated A1c."""
    records, cohort = _load_study_cohort(spark, data_dir)
    is_elevated_a1c = (F.col("code") == HEMOGLOBIN_A1C) & (
        F.col("value_as_number") >= 6.5
    )
    rules = [
        studies.min_age_rule(records, 18),
        studies.has_event_rule(records.all_visits(), None, -365),
        studies.has_event_rule(records.all_events(DRUG), 0, 90),
        studies.has_event_rule(records.all_readings().filter(is_elevated_a1c), 0, 365),
    ]
    return studies.cohort_attrition(records, cohort, rules)


def cohort_baseline_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest value per measurement in the year up to cohort entry."""
    return studies.cohort_baseline_measurements(*_load_study_cohort(spark, data_dir))


def cohort_characterisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohort with non-members on every condition, drug and procedure code."""
    return studies.cohort_characterisation(*_load_study_cohort(spark, data_dir))


def cohort_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cohort member to one control with the same gender and birth year."""
    return studies.cohort_matched_controls(*_load_study_cohort(spark, data_dir))


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's survival curves by gender."""
    return studies.cohort_survival(*_load_study_cohort(spark, data_dir))


def cohort_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's propensity score for cohort membership."""
    return patient_models.cohort_propensity_scores(
        *_load_study_cohort(spark, data_dir), STUDY_YEAR
    )


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist a readmission model on earlier stays, then score later stays."""
    stays = materialize(
        patient_models.build_stay_features(load_raw_records(spark, data_dir))
    )
    model_store_path = scratch_path(spark, "models")
    train_readmission_model(stays, TRAINING_CUTOFF_DATE, model_store_path)
    return score_stays(stays, SCORING_START_DATE, model_store_path)


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four phenotypes by median BMI, heart rate and blood pressure."""
    return patient_models.patient_clusters(
        load_raw_records(spark, data_dir), PHENOTYPE_FEATURES
    )
