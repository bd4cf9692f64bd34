"""Parse raw string columns into typed rows, still keyed by source patient and encounter IDs.

The parsers use only projections and filters, so batch and streaming jobs can share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import MissingInputError
from wardhouse.functions import concepts
from wardhouse.functions.parsing import day, parse_number
from wardhouse.model import (
    CONDITION,
    DRUG,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    RAW_EVENT_TIMES,
    UNMAPPED,
    Domain,
)
from wardhouse.sources.tables import Tables, optional_string_column, require_columns

# Raw columns required to build the warehouse.
REQUIRED_COLUMNS = {
    "patients": ("id", "birthdate", "deathdate", "gender", "race", "ethnicity"),
    "encounters": ("id", "start", "stop", "patient", "encounterclass"),
    "conditions": ("start", "stop", "patient", "encounter", "code"),
    "medications": ("start", "stop", "patient", "encounter", "code"),
    "procedures": ("start", "patient", "encounter", "code"),
    "observations": ("date", "patient", "encounter", "code", "value", "units", "type"),
}


def validate_raw_schema(raw: Tables) -> None:
    """Fail fast if any required table or column is missing."""
    for name, columns in REQUIRED_COLUMNS.items():
        if name not in raw:
            raise MissingInputError(f"The raw layer has no table '{name}'.")
        require_columns(raw[name], name, columns)


def filter_known_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Keep rows whose ``patient`` exactly matches an ``id`` in the raw patients table."""
    patient_ids = patients.select(F.col("id").alias("_known_id"))
    return df.join(patient_ids, F.col("patient") == F.col("_known_id"), "left_semi")


def find_unknown_patients(df: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Return distinct non-null ``patient`` values missing from single-column ``patient_ids``."""
    referenced_ids = df.select(F.col("patient").alias("patient")).dropna().distinct()
    # Force a sort-merge join: Spark underestimates one column of a wide table and would broadcast it.
    known_ids = (
        patient_ids.toDF("patient").withColumn("_known", F.lit(True)).hint("merge")
    )
    return (
        referenced_ids.join(known_ids, "patient", "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def parse_patients(patients: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each patient record's dates and demographic concepts, omitting direct identifiers."""
    return patients.select(
        F.col("id").alias("person_source_value"),
        day("birthdate").alias("birth_date"),
        day("deathdate").alias("death_date"),
        F.col("gender").alias("gender_source_value"),
        concepts.gender_concept("gender").alias("gender_concept_id"),
        F.col("race").alias("race_source_value"),
        concepts.race_concept("race").alias("race_concept_id"),
        F.col("ethnicity").alias("ethnicity_source_value"),
        concepts.ethnicity_concept("ethnicity").alias("ethnicity_concept_id"),
        *extra_cols,
    )


def parse_encounters(encounters: DataFrame) -> DataFrame:
    """Parse encounter dates and visit type. A missing end date defaults to the start date."""
    start_date = day("start")
    return encounters.select(
        F.col("id").alias("encounter"),
        F.col("patient").alias("patient"),
        start_date.alias("start_date"),
        F.coalesce(day("stop"), start_date).alias("end_date"),
        F.col("encounterclass").alias("visit_source_value"),
        concepts.visit_concept("encounterclass").alias("visit_concept_id"),
        optional_string_column(encounters, "organization"),
    )


def route_observations(observations: DataFrame) -> dict[Domain, DataFrame]:
    """Route numeric rows to measurements and the rest to observations, dropping null types."""
    is_numeric = concepts.is_numeric_type("type")
    return {
        MEASUREMENT: observations.filter(is_numeric),
        OBSERVATION: observations.filter(~is_numeric),
    }


def parse_events(domain: Domain, df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse a domain's rows from its raw table, using the column names common to all domains."""
    if domain.raw_table == "observations":
        df = route_observations(df)[domain]
    start_date = day(RAW_EVENT_TIMES[domain.raw_table])
    return df.select(
        *[F.col(name).alias(name) for name in ("patient", "encounter", "code")],
        optional_string_column(df, "description"),
        F.lit(UNMAPPED).alias("concept_id"),
        start_date.alias("start_date"),
        *_domain_specific_columns(domain, df, start_date),
        *extra_cols,
    )


def _domain_specific_columns(
    domain: Domain, df: DataFrame, start_date: Column
) -> list[Column]:
    if domain is CONDITION:
        return [day("stop").alias("end_date")]
    if domain is DRUG:
        end_date = F.coalesce(day("stop"), start_date)
        return [end_date.alias("end_date"), optional_string_column(df, "reasoncode")]
    if domain is PROCEDURE:
        return []
    if domain is MEASUREMENT:
        return [
            parse_number("value").alias("value_as_number"),
            F.col("units").alias("unit"),
        ]
    return [F.col("value").alias("value_as_string"), F.col("units").alias("unit")]
