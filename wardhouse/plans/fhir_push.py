"""Push exported bundles to a FHIR endpoint.

Each task writes a bundle's receipt to a journal next to the export before sending the next bundle.
Restarted runs and retried Spark tasks skip bundles already recorded as delivered. Delivery is
at-least-once: only bundles in flight during an interruption (one per connection) can be sent twice.
Export with the PUT method if delivery must be idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import EndpointNotReadyError
from wardhouse.plans.fhir_export import INDEX, bundle_folders
from wardhouse.plans.outcome import JobResult
from wardhouse.sources.fhir_endpoint import (
    FhirEndpoint,
    push_fhir_bundles,
    read_journal,
)
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.merged import upsert_table
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.store import Snapshot, Store

RECEIPTS_TABLE = upsert_table("receipts", ["bundle_no"], ["delivered", "run"])


def push_export(
    spark: SparkSession,
    export_path: str,
    endpoint: FhirEndpoint,
    max_connections: int | None = None,
) -> JobResult:
    """Send undelivered bundles over at most ``max_connections``, by default one per core.

    A rejected bundle marks the job as failed, but the remaining bundles are still sent.
    """
    snapshot = Store(spark, export_path).open("FHIR export")
    pending = bundle_folders(snapshot)
    if not endpoint.becomes_ready():
        raise EndpointNotReadyError(
            f"{endpoint.base_url} is not ready after {endpoint.polls} polls."
        )
    snapshot = recover_receipts(snapshot)
    if RECEIPTS_TABLE.name in snapshot:
        pending = pending.join(
            RECEIPTS_TABLE.read(snapshot).filter("delivered"), "bundle_no", "left_anti"
        )
    pending = pending.repartition(
        max_connections or spark.sparkContext.defaultParallelism
    )
    with scratch_scope(spark):
        new_receipts = push_fhir_bundles(
            pending, endpoint, HadoopPath(spark, _journal_path(snapshot)).uri()
        )
        receipts = read_receipts(_publish_receipts(snapshot, materialize(new_receipts)))
    rejected = receipts.filter(~F.col("delivered")).select(
        "bundle_no", "http_status", "error"
    )
    return JobResult(
        receipts.drop("error"), export_path, rejected.isEmpty(), {"Refused": rejected}
    )


def recover_receipts(snapshot: Snapshot) -> Snapshot:
    """Publish any receipts left in the journal by an interrupted run."""
    spark = snapshot.store.spark
    journal_path = _journal_path(snapshot)
    if not HadoopPath(spark, journal_path).exists():
        return snapshot
    return _publish_receipts(snapshot, read_journal(spark, journal_path))


def read_receipts(snapshot: Snapshot) -> DataFrame:
    """Return the latest published receipt for each sent bundle, without triggering any sends."""
    entry_counts = snapshot[INDEX].select(
        "bundle_no", F.col("entry_count").alias("entries_sent")
    )
    return (
        RECEIPTS_TABLE.read(snapshot)
        .join(entry_counts, "bundle_no")
        .select(
            "bundle_no",
            "http_status",
            "entries_sent",
            "entries_processed",
            "delivered",
            "error",
        )
    )


def _journal_path(snapshot: Snapshot) -> str:
    """Return this version's journal path. Publishing receipts rolls over to a new journal."""
    return f"{snapshot.store.root}/journals/{snapshot.version:08d}"


def _publish_receipts(snapshot: Snapshot, receipts: DataFrame) -> Snapshot:
    revision = snapshot.amend()
    RECEIPTS_TABLE.add(
        revision,
        RECEIPTS_TABLE.merge(receipts.withColumn("run", F.lit(snapshot.version))),
    )
    return revision.commit()
