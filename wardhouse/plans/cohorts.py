"""Jobs for cohort requests and study extracts. They do not modify the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardhouse.model import CDM_TABLES
from wardhouse.operators.cohorts import restrict_to_cohort
from wardhouse.operators.relational import count_table_rows
from wardhouse.operators.requests import run_cohort_requests, validate_requests
from wardhouse.plans.build import cdm_overview
from wardhouse.plans.outcome import JobResult, find_stale_folders
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Tables

ANSWERS_TABLE = "answers"
AUDIT_TABLE = "audit"


def process_requests(
    records: Records, requests: DataFrame, results_path: str
) -> JobResult:
    """Write one answer per request, and append new requests and their outcomes to the audit log."""
    validated = materialize(validate_requests(requests))
    revision = Store(requests.sparkSession, results_path).amend()
    answers = revision.write(ANSWERS_TABLE, run_cohort_requests(records, validated))
    audit = validated.drop("argument").join(
        answers.select("request_id", "n"), "request_id"
    )
    if AUDIT_TABLE in revision.tables:
        audit = audit.join(revision.tables[AUDIT_TABLE], "request_id", "left_anti")
    revision.append(AUDIT_TABLE, audit)
    revision.commit()
    return JobResult(answers, revision.path)


def extract_cohort(cdm: Tables, members: DataFrame, study_path: str) -> JobResult:
    """Replace a study extract with the nine CDM tables, filtered to the members' ``person_id``."""
    members = materialize(members.select("person_id"))
    revision = Store(members.sparkSession, study_path).replace()
    revision.write_all(
        {t: restrict_to_cohort(cdm[t], members, "person_id") for t in CDM_TABLES}
    )
    warehouse_counts = count_table_rows({table: cdm[table] for table in CDM_TABLES})
    snapshot = revision.commit()
    report = (
        cdm_overview(snapshot)
        .select("table_name", "row_count", "person_count")
        .join(warehouse_counts.toDF("table_name", "warehouse_count"), "table_name")
    )
    return JobResult(report, revision.path, findings=find_stale_folders(snapshot))
