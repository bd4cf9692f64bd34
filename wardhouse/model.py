"""Table definitions and standard codes for the common data model (CDM)."""

from __future__ import annotations

from dataclasses import dataclass, field

# Standard OMOP concept ids. The lookups are keyed by the lower-cased source value.
UNMAPPED = 0
EHR_RECORD = 32817
MALE, FEMALE = 8507, 8532
INPATIENT = 9201
OUTPATIENT = 9202
EMERGENCY = 9203
GENDER_CONCEPTS = {"m": MALE, "f": FEMALE}
RACE_CONCEPTS = {
    "white": 8527,
    "black": 8516,
    "asian": 8515,
    "native": 8657,
    "hawaiian": 8557,
}
ETHNICITY_CONCEPTS = {"hispanic": 38003563, "nonhispanic": 38003564}
VISIT_CONCEPTS = {
    "inpatient": INPATIENT,
    "emergency": EMERGENCY,
    "urgentcare": EMERGENCY,
    "ambulatory": OUTPATIENT,
    "wellness": OUTPATIENT,
    "outpatient": OUTPATIENT,
}

# LOINC codes for vital signs, whose values must be positive.
HEIGHT = "8302-2"
WEIGHT = "29463-7"
BODY_MASS_INDEX = "39156-5"
TEMPERATURE = "8310-5"
HEART_RATE = "8867-4"
VITAL_SIGNS = (HEIGHT, WEIGHT, BODY_MASS_INDEX, TEMPERATURE, HEART_RATE)

# Source vocabulary used for concept mapping when none is specified.
DEFAULT_SOURCE_VOCABULARY = "ICD10_FR"


@dataclass(frozen=True)
class Domain:
    """Definition of one of the five coded clinical event tables.

    ``columns`` maps each CDM column, excluding the surrogate key, to its staging column.
    ``vocabulary`` is the vocabulary of the source codes, and ``concept_domains`` lists the
    ``domain_id`` values allowed for their target concepts.
    """

    table: str
    raw_table: str
    vocabulary: str
    concept_domains: tuple[str, ...]
    columns: dict[str, str] = field(hash=False)

    def column(self, staged_name: str) -> str:
        """Return the CDM column name for a staging column."""
        return {staged: cdm_name for cdm_name, staged in self.columns.items()}[
            staged_name
        ]


CONDITION = Domain(
    table="condition_occurrence",
    raw_table="conditions",
    vocabulary="SNOMED",
    concept_domains=("Condition",),
    columns={
        "person_id": "person_id",
        "condition_concept_id": "concept_id",
        "condition_start_date": "start_date",
        "condition_end_date": "end_date",
        "condition_type_concept_id": "type_concept_id",
        "condition_source_value": "code",
        "condition_source_concept_id": "source_concept_id",
        "visit_occurrence_id": "visit_occurrence_id",
    },
)
DRUG = Domain(
    table="drug_exposure",
    raw_table="medications",
    vocabulary="RxNorm",
    concept_domains=("Drug",),
    columns={
        "person_id": "person_id",
        "drug_concept_id": "concept_id",
        "drug_exposure_start_date": "start_date",
        "drug_exposure_end_date": "end_date",
        "drug_type_concept_id": "type_concept_id",
        "drug_source_value": "code",
        "visit_occurrence_id": "visit_occurrence_id",
    },
)
PROCEDURE = Domain(
    table="procedure_occurrence",
    raw_table="procedures",
    vocabulary="SNOMED",
    concept_domains=("Procedure",),
    columns={
        "person_id": "person_id",
        "procedure_concept_id": "concept_id",
        "procedure_date": "start_date",
        "procedure_type_concept_id": "type_concept_id",
        "procedure_source_value": "code",
        "visit_occurrence_id": "visit_occurrence_id",
    },
)
MEASUREMENT = Domain(
    table="measurement",
    raw_table="observations",
    vocabulary="LOINC",
    concept_domains=("Measurement",),
    columns={
        "person_id": "person_id",
        "measurement_concept_id": "concept_id",
        "measurement_date": "start_date",
        "measurement_type_concept_id": "type_concept_id",
        "value_as_number": "value_as_number",
        "unit_source_value": "unit",
        "measurement_source_value": "code",
        "visit_occurrence_id": "visit_occurrence_id",
    },
)
OBSERVATION = Domain(
    table="observation",
    raw_table="observations",
    vocabulary="LOINC",
    concept_domains=("Observation", "Measurement"),
    columns={
        "person_id": "person_id",
        "observation_concept_id": "concept_id",
        "observation_date": "start_date",
        "observation_type_concept_id": "type_concept_id",
        "value_as_string": "value_as_string",
        "unit_source_value": "unit",
        "observation_source_value": "code",
        "visit_occurrence_id": "visit_occurrence_id",
    },
)
DOMAINS = (CONDITION, DRUG, PROCEDURE, MEASUREMENT, OBSERVATION)
DOMAINS_BY_TABLE = {domain.table: domain for domain in DOMAINS}

RAW_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "procedures",
    "observations",
)

# Event time column of each raw event table.
RAW_EVENT_TIMES = {
    "conditions": "start",
    "medications": "start",
    "procedures": "start",
    "observations": "date",
}

# Raw tables with a foreign key to the patients table.
PATIENT_TABLES = ("encounters", *RAW_EVENT_TIMES)

# Primary date column of each of the nine CDM tables.
CDM_DATES = {
    "person": "birth_datetime",
    "death": "death_date",
    "visit_occurrence": "visit_start_date",
    "observation_period": "observation_period_start_date",
    **{domain.table: domain.column("start_date") for domain in DOMAINS},
}
CDM_TABLES = tuple(CDM_DATES)
# Auxiliary lookup tables: the labels of each code, and the source encounter id of each visit.
LABELS_TABLE = "label_dictionary"
VISIT_KEYS_TABLE = "visit_keys"


def id_column(table: str) -> str:
    """Return the name of a CDM table's surrogate key column."""
    return f"{table}_id"


def raw_table_name(table: str) -> str:
    """Return the prefixed name that distinguishes a raw table from a CDM table in reports."""
    return f"raw_{table}"
