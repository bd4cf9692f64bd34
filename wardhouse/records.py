"""A common interface to patient records from a raw export or a built warehouse.

Cohort queries, studies and the FHIR export are written against `Records`. On raw tables they need
no build or surrogate keys, and ``patient`` and ``encounter`` hold the source IDs. On a warehouse
those two columns hold ``person_id`` and ``visit_occurrence_id``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import MissingInputError
from wardhouse.functions.concepts import gender_name
from wardhouse.functions.parsing import is_finite
from wardhouse.functions.text import null_to_empty
from wardhouse.model import (
    LABELS_TABLE,
    MEASUREMENT,
    RAW_EVENT_TIMES,
    VISIT_KEYS_TABLE,
    Domain,
    raw_table_name,
)
from wardhouse.operators import staging
from wardhouse.operators.cdm import restage_persons
from wardhouse.operators.labels import build_label_dictionary
from wardhouse.operators.relational import union_all
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import LazyTables, Tables


class Records(ABC):
    """Typed patients, visits and events.

    Methods prefixed with ``all_`` may include rows for unknown patients. Operators that aggregate
    per patient should start from these and apply `known` to the result, which shuffles far less
    data than filtering every row first.
    """

    @property
    @abstractmethod
    def patients(self) -> DataFrame:
        """One row per person: ``patient, source_id, birth_date, death_date, gender``."""

    @abstractmethod
    def all_visits(self) -> DataFrame:
        """Return visits as ``encounter, patient, start_date, end_date, visit_concept_id``."""

    @abstractmethod
    def identified_visits(self) -> DataFrame:
        """Return `all_visits` with the encounter's ``source_id``, if source IDs were retained."""

    @abstractmethod
    def all_events(self, domain: Domain) -> DataFrame:
        """Return ``patient, encounter, code, concept_id, start_date`` plus the domain's columns."""

    @abstractmethod
    def labels(self, domain: Domain) -> DataFrame:
        """Return the materialized distinct ``code, description`` of the domain's raw table."""

    @abstractmethod
    def known(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``patient`` exists in `patients`."""

    def with_owners(self, df: DataFrame) -> DataFrame:
        """Filter to known patients and add the patient's source ID as ``owner``."""
        return df.join(
            self.patients.selectExpr("patient", "source_id AS owner"), "patient"
        )

    def visits(self) -> DataFrame:
        """Return the visits of known patients."""
        return self.known(self.all_visits())

    def events(self, domain: Domain) -> DataFrame:
        """Return the domain's events for known patients."""
        return self.known(self.all_events(domain))

    def all_readings(self) -> DataFrame:
        """Return measurements with a code and a finite value. Null units become empty strings."""
        return (
            self.all_events(MEASUREMENT)
            .filter(F.col("code").isNotNull() & is_finite("value_as_number"))
            .withColumn("unit", null_to_empty("unit"))
        )

    def histories(self, *domains: Domain) -> DataFrame:
        """Return ``row_count, first_date`` per ``domain``, known ``patient`` and ``code``."""
        coded_events = union_all(
            self.all_events(domain).select(
                F.lit(domain.table).alias("domain"), "patient", "code", "start_date"
            )
            for domain in domains
        ).filter(F.col("code").isNotNull())
        return self.known(
            coded_events.groupBy("domain", "patient", "code").agg(
                F.count("*").alias("row_count"), F.min("start_date").alias("first_date")
            )
        )

    def observation_periods(self) -> DataFrame:
        """Return the result of `aggregate_visit_spans` for known patients."""
        return self.known(aggregate_visit_spans(self.all_visits()))


def aggregate_visit_spans(visits: DataFrame) -> DataFrame:
    """Return each patient's earliest visit start, latest visit end and visit count."""
    return visits.groupBy("patient").agg(
        F.min("start_date").alias("period_start"),
        F.max("end_date").alias("period_end"),
        F.count("*").alias("visit_count"),
    )


def require_raw_column(df: DataFrame, column_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if it lacks the given `RawRecords`-only column."""
    if column_name not in df.columns:
        raise MissingInputError(
            f"A warehouse does not keep '{column_name}'. Use the raw layer for this."
        )
    return df


def _select_patient_columns(persons: DataFrame, key_col: str) -> DataFrame:
    return persons.select(
        F.col(key_col).alias("patient"),
        F.col("person_source_value").alias("source_id"),
        "birth_date",
        "death_date",
        gender_name("gender_concept_id").alias("gender"),
    )


class RawRecords(Records):
    """Records read directly from raw tables.

    These include columns that the CDM omits: an event's ``description``, a drug's ``reasoncode``
    and a visit's ``organization``.
    """

    def __init__(self, raw: Tables):
        self._raw = raw
        self._labels = LazyTables(
            RAW_EVENT_TIMES,
            lambda name: materialize(
                build_label_dictionary(raw, [name]).drop("source_table")
            ),
            "the label dictionary",
        )

    @cached_property
    def patients(self) -> DataFrame:
        return _select_patient_columns(
            staging.parse_patients(self._raw["patients"]), "person_source_value"
        )

    def all_visits(self) -> DataFrame:
        return staging.parse_encounters(self._raw["encounters"])

    def identified_visits(self) -> DataFrame:
        return self.all_visits().withColumn("source_id", F.col("encounter"))

    def all_events(self, domain: Domain) -> DataFrame:
        return staging.parse_events(domain, self._raw[domain.raw_table])

    def labels(self, domain: Domain) -> DataFrame:
        return self._labels[domain.raw_table]

    def known(self, df: DataFrame) -> DataFrame:
        return staging.filter_known_patients(df, self._raw["patients"])

    def with_owners(self, df: DataFrame) -> DataFrame:
        return self.known(df).withColumn("owner", F.col("patient"))


class WarehouseRecords(Records):
    """Records read from a built warehouse, where every row belongs to a known person."""

    def __init__(self, warehouse: Tables):
        self._tables = warehouse

    @cached_property
    def patients(self) -> DataFrame:
        persons = restage_persons(self._tables["person"], self._tables["death"])
        return _select_patient_columns(persons, "person_id")

    def all_visits(self) -> DataFrame:
        return self._tables["visit_occurrence"].withColumnsRenamed(
            {
                "visit_occurrence_id": "encounter",
                "person_id": "patient",
                "visit_start_date": "start_date",
                "visit_end_date": "end_date",
            }
        )

    def identified_visits(self) -> DataFrame:
        if VISIT_KEYS_TABLE not in self._tables:
            return self.all_visits()
        visit_keys = self._tables[VISIT_KEYS_TABLE].select(
            "visit_occurrence_id", "visit_source_id"
        )
        return self.all_visits().join(
            visit_keys.toDF("encounter", "source_id"), "encounter", "left"
        )

    def all_events(self, domain: Domain) -> DataFrame:
        key_renames = {"person_id": "patient", "visit_occurrence_id": "encounter"}
        events = self._tables[domain.table].select(*domain.columns)
        return events.withColumnsRenamed({**domain.columns, **key_renames})

    def labels(self, domain: Domain) -> DataFrame:
        label_dictionary = self._tables[LABELS_TABLE]
        domain_labels = label_dictionary.filter(
            F.col("source_table") == raw_table_name(domain.raw_table)
        )
        return domain_labels.drop("source_table")

    def known(self, df: DataFrame) -> DataFrame:
        return df
