"""Registry of streaming jobs that read their inputs from the tables in a folder.

Static tables are reloaded for every micro-batch, so a running job sees new persons and visits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.model import MEASUREMENT, VISIT_KEYS_TABLE
from wardhouse.operators import cdm
from wardhouse.sources.store import Revision, Snapshot, open_tables, table_path
from wardhouse.sources.tables import Tables
from wardhouse.streaming import encounters, medications, observations, requests
from wardhouse.streaming.feeds import StoreSink, read_feed

_PERSON_KEYS = "person_keys"
_ID_ASSIGNED_FILES = "numbered_files"


def _load_patients(folder: str, revision: Revision) -> DataFrame:
    """Load patient ids from the target warehouse, falling back to the source folder."""
    target_tables = revision.tables
    if "person" in target_tables:
        return target_tables["person"].select("person_source_value").toDF("patient")
    return (
        open_tables(target_tables.store.spark, folder)["patients"]
        .select("id")
        .toDF("patient")
    )


def _load_id_mappings(folder: str, revision: Revision) -> list[DataFrame]:
    """Load the person and visit id mappings from the target warehouse.

    If the target has no ``person`` table, the stream maintains its own mappings for the source
    folder and extends them whenever the list of patient and encounter files changes.
    """
    if "person" in revision.tables:
        return [revision.tables["person"], revision.tables[VISIT_KEYS_TABLE]]
    raw_tables = open_tables(revision.tables.store.spark, folder)
    input_files = sorted(
        raw_tables["patients"].inputFiles() + raw_tables["encounters"].inputFiles()
    )
    digest = hashlib.sha256("\n".join(input_files).encode()).hexdigest()
    if revision.notes.get(_ID_ASSIGNED_FILES) != digest:
        _assign_missing_ids(raw_tables, revision)
        revision.notes[_ID_ASSIGNED_FILES] = digest
    return [revision.tables[_PERSON_KEYS], revision.tables[VISIT_KEYS_TABLE]]


def _assign_missing_ids(raw_tables: Tables, revision: Revision) -> None:
    """Assign surrogate keys to new patients and encounters. Initial ids match a batch build."""

    def get_unmapped_rows_and_last_id(
        table: str, mapping_table: str
    ) -> tuple[DataFrame, int]:
        if mapping_table not in revision.tables:
            return raw_tables[table], 0
        mapping_df = revision.tables[mapping_table].toDF("id", "number")
        last_id = mapping_df.agg(F.max("number")).first()[0] or 0
        return raw_tables[table].join(mapping_df, "id", "left_anti"), last_id

    persons = cdm.stage_persons(
        *get_unmapped_rows_and_last_id("patients", _PERSON_KEYS)
    )
    revision.append(_PERSON_KEYS, persons.select("person_source_value", "person_id"))
    new_encounters, last_id = get_unmapped_rows_and_last_id(
        "encounters", VISIT_KEYS_TABLE
    )
    visits = cdm.stage_visits(new_encounters, revision.tables[_PERSON_KEYS], last_id)
    revision.append(VISIT_KEYS_TABLE, cdm.build_visit_keys(visits))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its entry point, feeds, static inputs and output reader."""

    function: Callable[..., StreamingQuery]
    feeds: tuple[str, ...]
    static_inputs: Callable[[str, Revision], object] | None
    read: Callable[[Snapshot], DataFrame]

    def start(
        self, folder: str, sink: StoreSink, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, reading the job's feeds from the tables in ``folder``."""
        spark = sink.store.spark
        feeds = [
            read_feed(spark, table, table_path(spark, folder, table), files_per_batch)
            for table in self.feeds
        ]
        static_loaders = (
            [partial(self.static_inputs, folder)] if self.static_inputs else []
        )
        return self.function(*feeds, *static_loaders, sink)

    def catch_up(
        self, folder: str, sink: StoreSink, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files and return the job's output table."""
        self.start(folder, sink, files_per_batch).awaitTermination()
        return self.read(sink.store.open("output of the stream"))


STREAM_JOBS = {
    "measurements": StreamJob(
        observations.stream_measurements,
        ("observations",),
        _load_id_mappings,
        itemgetter(MEASUREMENT.table),
    ),
    "latest_vitals": StreamJob(
        observations.stream_latest_vitals,
        ("observations",),
        _load_patients,
        observations.LATEST_VITALS.read,
    ),
    "quality_monitor": StreamJob(
        observations.stream_quality_monitor,
        ("observations",),
        _load_patients,
        observations.FEED_QUALITY.read,
    ),
    "observation_periods": StreamJob(
        encounters.stream_observation_periods,
        ("encounters",),
        _load_patients,
        encounters.OBSERVATION_PERIODS.read,
    ),
    "visit_counts": StreamJob(
        encounters.stream_visit_counts,
        ("encounters",),
        _load_patients,
        encounters.WEEKLY_VISITS.read,
    ),
    "condition_visits": StreamJob(
        encounters.stream_condition_visits,
        ("conditions", "encounters"),
        None,
        itemgetter(encounters.CONDITION_VISITS),
    ),
    "distinct_medications": StreamJob(
        medications.stream_distinct_medications,
        ("medications",),
        None,
        itemgetter(medications.DISTINCT_MEDICATIONS),
    ),
    "request_audit": StreamJob(
        requests.stream_request_audit,
        ("cohort_requests",),
        None,
        requests.REQUEST_SESSIONS.read,
    ),
}
