"""Queries that load an export and build the common data model (CDM) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.cdm import DerivedCdm
from wardhouse.plans import load, mapping, partner
from wardhouse.queries.inputs import load_partner_files, build_scratch_warehouse
from wardhouse.sources.csv_export import CsvFiles
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.store import open_tables

IMMUNIZATION_COLUMNS = (
    "date",
    "patient",
    "encounter",
    "code",
    "description",
    "base_cost",
)


def load_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files in ``export_files`` into a raw layer and return a per-table report."""
    files = CsvFiles.from_contents(open_tables(spark, data_dir)["export_files"])
    return load.load_csv_files(files, scratch_path(spark, "raw")).report


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all immunization files as string columns, with each record's source file path."""
    files = CsvFiles.from_contents(
        open_tables(spark, data_dir)["export_files"], ["immunizations"]
    )
    return files.table("immunizations", IMMUNIZATION_COLUMNS, with_path=True)


def merge_partner_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and map the warehouse, then merge the files in ``partner_export_files`` into it."""
    tables = open_tables(spark, data_dir)
    concept_map = tables[mapping.CONCEPT_MAP_TABLE]
    warehouse_path = build_scratch_warehouse(spark, tables)
    mapping.remap_warehouse(concept_map, warehouse_path)
    return partner.merge_csv_files(
        load_partner_files(tables), concept_map, warehouse_path
    ).report


def _derive_cdm(spark: SparkSession, data_dir: str) -> DerivedCdm:
    return DerivedCdm(open_tables(spark, data_dir))


def stage_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed persons with the ``person_id`` surrogate key used by all CDM tables."""
    return _derive_cdm(spark, data_dir).staged["persons"]


def stage_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed visits with surrogate keys, keeping the encounter ID as the event join key."""
    return _derive_cdm(spark, data_dir).staged["visits"]


def cdm_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registration, with birth date parts and demographic concepts."""
    return _derive_cdm(spark, data_dir)["person"]


def cdm_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with a death date."""
    return _derive_cdm(spark, data_dir)["death"]


def cdm_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter of a known patient."""
    return _derive_cdm(spark, data_dir)["visit_occurrence"]


def cdm_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one period per person with a visit, from the earliest start to the latest end."""
    return _derive_cdm(spark, data_dir)["observation_period"]


def cdm_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known patients' conditions, linked to visits. A null end date stays null."""
    return _derive_cdm(spark, data_dir)["condition_occurrence"]


def cdm_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known patients' medications, linked to visits. End date defaults to start date."""
    return _derive_cdm(spark, data_dir)["drug_exposure"]


def cdm_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known patients' procedures, linked to visits."""
    return _derive_cdm(spark, data_dir)["procedure_occurrence"]


def cdm_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known patients' numeric observations, keeping unparseable values as nulls."""
    return _derive_cdm(spark, data_dir)["measurement"]


def cdm_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known patients' non-numeric observations, with the value as a string."""
    return _derive_cdm(spark, data_dir)["observation"]
