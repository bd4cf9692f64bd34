"""Queries that maintain the person registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wardhouse.plans.persons import merge_patient_updates
from wardhouse.queries.inputs import build_scratch_warehouse
from wardhouse.sources.store import open_tables


def upsert_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``raw_patient_updates`` into newly built person and death tables."""
    raw = open_tables(spark, data_dir)
    warehouse_path = build_scratch_warehouse(spark, raw, ["person", "death"])
    return merge_patient_updates(raw["patient_updates"], warehouse_path).report
