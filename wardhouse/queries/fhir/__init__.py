"""Queries that export patients as FHIR resources, entries and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wardhouse.operators.relational import union_all
from wardhouse.queries.inputs import load_raw_records
from wardhouse.sources.scratch import scratch_path
