"""Streaming file sources and a sink that applies each micro-batch to a store exactly once.

Clinical records can arrive years after their event date, so these jobs do not use watermarks.
Instead, they use operations whose results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.operators.relational import lookup
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.store import Revision, Store


def _string_columns_ddl(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


FEED_SCHEMAS = {
    "encounters": _string_columns_ddl(
        "id start stop patient organization encounterclass"
    ),
    "conditions": _string_columns_ddl("start stop patient encounter code description"),
    "medications": _string_columns_ddl(
        "start stop patient encounter code description dispenses totalcost reasoncode"
    ),
    "observations": _string_columns_ddl(
        "date patient encounter code description value units type"
    ),
    "cohort_requests": "request_id bigint, requested_at timestamp_ntz, "
    + _string_columns_ddl("requester operation term top_n"),
}
MAX_BATCH_BYTES = 256 << 30

# Given a micro-batch's revision, returns the currently known ids as a single ``patient`` column.
PatientsLoader = Callable[[Revision], DataFrame]

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


def read_feed(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, using the table's feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_path = HadoopPath(spark, path)
    if source_path.exists() and not source_path.is_folder():
        # The file source accepts only directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. The current timestamp is fixed per micro-batch,
    even on replay.
    """
    return (
        feed.withColumn("_batch_time", F.unix_micros(F.current_timestamp()))
        .groupBy(*feed.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def filter_by_batch_keys(
    batch_df: DataFrame, batch_key: str, static_df: DataFrame, static_key: str
) -> DataFrame:
    """Return the static table's rows whose ``static_key`` appears in the batch's ``batch_key``.

    Spark cannot broadcast the left side of a left outer join, so it would shuffle the entire static
    table for even the smallest batch. With this semi join, a small batch costs only a table scan.
    """
    return lookup(
        static_df,
        materialize(batch_df.select(batch_key).distinct().toDF(static_key)),
        static_key,
        "left_semi",
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `_STATE_STORE_DEFAULTS` not set on the session while a query starts."""
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StoreSink:
    """Streaming sink that writes micro-batches to a store.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without
    one, it processes all available files and terminates.
    """

    store: Store
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Revision, DataFrame], None],
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of ``stream_df``.

        The batch id is committed atomically with the output of ``process_batch``. If the job stops
        before Spark checkpoints that batch, the replayed batch is detected and not written again.
        """
        batch_id_key = f"{name}_batch"

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.store.spark):
                if stateful:
                    # State is updated only when the batch is evaluated, so evaluate it exactly once.
                    batch_df = materialize(batch_df, self.store.spark)
                revision = self.store.amend()
                if batch_id > revision.notes.get(batch_id_key, -1):
                    process_batch(revision, batch_df)
                    revision.commit(**{batch_id_key: batch_id})

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch_once)
            .outputMode("update" if stateful else "append")
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{name}")
            .trigger(**trigger)
        )
        with _apply_state_store_defaults(stream_df.sparkSession):
            return writer.start()
