"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss and are deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardhouse.errors import MissingInputError
from wardhouse.sources.files import TemporaryFolder

# For tables dominated by string IDs and hashes, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"

_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp directory."""
    spark_context = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if spark_context.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise MissingInputError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint folder, creating it on first use."""
    checkpoint_folder = get_checkpoint_folder(spark)
    with _application_folders_lock:
        if checkpoint_folder not in _application_folders:
            _application_folders[checkpoint_folder] = TemporaryFolder(
                spark, checkpoint_folder, "wardhouse"
            ).path
        return _application_folders[checkpoint_folder]


def _current_scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_application_folder(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{_current_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Delete the block's intermediate tables on exit. Its results must be written elsewhere first.

    Yields a unique scratch path that outlives the block, for a result that is itself intermediate.
    """
    result_path = scratch_path(spark, "result")
    folder = TemporaryFolder(spark, get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield result_path
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    path: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``spark`` if given or else its own session.

    Besides truncating the lineage, this gives Spark accurate size statistics. Joins then broadcast
    the result only if it is under the broadcast threshold, and shuffle it otherwise.
    """
    spark = spark or df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, count_expr: Column, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and evaluate the ``count_expr`` aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("count")), path=path
    )
    return materialized_df, observation.get["count"]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint after each write."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, state_df: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
        """Checkpoint the next iteration's state with `materialize_and_count`."""
        spark = state_df.sparkSession
        previous_folder, self._folder = self._folder, TemporaryFolder(
            spark, _current_scratch_folder(spark), "step"
        )
        result = materialize_and_count(
            state_df, count_expr, f"{self._folder.path}/state"
        )
        if previous_folder:
            previous_folder.discard()
        return result
