"""Jobs that upsert patient records and publish pseudonymised releases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardhouse.operators.cdm import cdm_death, cdm_person, restage_persons
from wardhouse.operators.persons import latest_updates, upsert_persons, vet_updates
from wardhouse.operators.privacy import pseudonymise, summarise_release
from wardhouse.plans.outcome import JobResult, find_stale_folders
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Tables

APPLIED_UPDATES_TABLE = "applied_updates"
REJECTED_UPDATES_TABLE = "rejected_updates"


def merge_patient_updates(updates: DataFrame, warehouse_path: str) -> JobResult:
    """Upsert patient updates into ``person`` and ``death`` in a single commit.

    Applied and rejected updates are stored in their own tables. The merge is idempotent, and the
    resulting attributes do not depend on how the updates are ordered or batched.
    """
    snapshot = Store(updates.sparkSession, warehouse_path).open("warehouse")
    revision = snapshot.amend()
    validated = vet_updates(updates)
    latest = revision.write(
        APPLIED_UPDATES_TABLE,
        latest_updates(validated, snapshot.get(APPLIED_UPDATES_TABLE)),
    )
    existing_persons = restage_persons(snapshot["person"], snapshot["death"])
    persons = upsert_persons(existing_persons, latest)
    rejected = validated.dropna(subset="reason")
    if REJECTED_UPDATES_TABLE in snapshot:
        rejected = rejected.unionByName(
            snapshot[REJECTED_UPDATES_TABLE], allowMissingColumns=True
        )
    revision.write_all(
        {
            "person": cdm_person(persons),
            "death": cdm_death(persons),
            REJECTED_UPDATES_TABLE: rejected.distinct(),
        }
    )
    findings = {"Rejected updates": revision.commit()[REJECTED_UPDATES_TABLE]}
    report = persons.select(
        "person_id",
        "person_source_value",
        "birth_date",
        "death_date",
        "gender_concept_id",
        "outcome",
    )
    return JobResult(report, revision.path, findings=findings)


def release_pseudonymised(raw: Tables, secret: bytes, release_path: str) -> JobResult:
    """Replace a research release with the six raw tables, pseudonymised using ``secret``."""
    revision = Store(raw["patients"].sparkSession, release_path).replace()
    revision.write_all(pseudonymise(raw, secret))
    snapshot = revision.commit()
    return JobResult(
        summarise_release(snapshot),
        revision.path,
        findings=find_stale_folders(snapshot),
    )
