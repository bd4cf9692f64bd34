"""A versioned table store with atomic multi-table commits.

A job writes its tables to a new folder with Spark's standard writers, then commits a small JSON
manifest that lists the live folders::

    <root>/v00000007-3f9c21ab/person/part-....parquet
    <root>/_current/00000007.json

Readers use the latest manifest. They see the state before or after a job, never a mix, and a job
that fails before committing has no visible effect. Nothing is overwritten or deleted:
`Store.superseded` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardhouse.errors import ConcurrentWriteError, MissingInputError
from wardhouse.session import map_concurrently
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.scratch import HIGH_COMPRESSION_CODEC
from wardhouse.sources.tables import LazyTables, Tables, parquet_paths, parquet_tables

_VERSION_FOLDER_PATTERN = re.compile(r"v[0-9]{8}-[0-9a-f]{8}")
_COMPACTED_AT_ONCE = 8


class Snapshot(LazyTables):
    """The tables of one published version, with their commit metadata (``notes``)."""

    def __init__(self, store: Store, version: int, entries: Mapping, notes: Mapping):
        super().__init__(entries, self._read, store.root)
        self.store = store
        self.version = version
        self.entries = entries
        self.notes = notes

    def paths(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        return [
            f"{self.store.root}/{folder}" for folder in self.entries[name]["folders"]
        ]

    def additions(self, name: str) -> int:
        """Return the number of appends to a table since its last full write."""
        return self.entries[name].get("additions", 0)

    def amend(self) -> Revision:
        """Start the next version, which inherits any tables and notes it does not overwrite."""
        return Revision(self.store, self.version + 1, self.entries, self.notes)

    def _read(self, name: str) -> DataFrame:
        entry = self.entries[name]
        schema = StructType.fromJson(entry["schema"])
        reader = self.store.spark.read
        return reader.load(
            self.paths(name), entry["format"], schema, **entry["options"]
        )


class Store:
    """A folder of tables that are versioned and committed together.

    A track is an independent sequence of manifests. Readers use the ``current`` track. A
    multi-stage job can checkpoint its progress on another track in the same folder, and publish to
    ``current`` when it finishes.
    """

    def __init__(self, spark: SparkSession, root: str, track: str = "current"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = f"{self.root}/_{track}"
        self._seen_version = 0

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been published."""
        version = self._seen_version
        if version == 0:
            names = HadoopPath(self.spark, self._manifests).names()
            version = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        while version and self._manifest(version + 1).exists():
            version += 1
        self._seen_version = version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._manifest(version).read_text())
        return Snapshot(self, version, manifest["tables"], manifest["notes"])

    def open(self, description: str = "store") -> Snapshot:
        """Return the latest snapshot, raising MissingInputError if nothing has been published."""
        snapshot = self.latest()
        if snapshot.version == 0:
            raise MissingInputError(f"There is no {description} at {self.root}.")
        return snapshot

    def amend(self) -> Revision:
        """Start a revision based on the latest snapshot. See `Snapshot.amend`."""
        return self.latest().amend()

    def replace(self) -> Revision:
        """Start an empty revision that inherits no tables or notes."""
        return Revision(self, self.latest().version + 1, {}, {})

    def publish(self, version: int, entries: Mapping, notes: Mapping) -> Snapshot:
        """Write the manifest, raising ConcurrentWriteError if the version already exists."""
        if not self._manifest(version).write_new(
            json.dumps({"tables": entries, "notes": notes})
        ):
            raise ConcurrentWriteError(
                f"Version {version} of {self.root} was written by another job."
            )
        return Snapshot(self, version, entries, notes)

    def superseded(self) -> list[str]:
        """List the table folders that no track's latest snapshot references.

        This includes the uncommitted folders of any running job.
        """
        names = HadoopPath(self.spark, self.root).names()
        snapshots = [
            Store(self.spark, self.root, n[1:]).latest()
            for n in names
            if n.startswith("_")
        ]
        live_paths = {
            path
            for snapshot in snapshots
            for table in snapshot
            for path in snapshot.paths(table)
        }
        version_paths = [
            f"{self.root}/{name}"
            for name in names
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]
        table_paths = [
            f"{v}/{table}"
            for v in version_paths
            for table in HadoopPath(self.spark, v).names()
        ]
        return [path for path in table_paths if path not in live_paths]

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._manifests}/{version:08d}.json")


class Revision:
    """An uncommitted version, invisible to readers until `commit`."""

    def __init__(self, store: Store, version: int, entries: Mapping, notes: Mapping):
        self._store, self._version = store, version
        self._folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        self._entries = dict(entries)
        self.notes = dict(notes)
        self.path = f"{store.root}/{self._folder}"

    @property
    def tables(self) -> Snapshot:
        """A snapshot of this revision's tables, including uncommitted writes."""
        return Snapshot(self._store, self._version, dict(self._entries), self.notes)

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: Any,
    ) -> None:
        """Replace a table's contents with ``df``."""
        if file_format == "parquet":
            options.setdefault("compression", HIGH_COMPRESSION_CODEC)
        df.write.save(
            f"{self.path}/{name}", file_format, partitionBy=partition_by, **options
        )
        self._entries[name] = {
            "folders": [f"{self._folder}/{name}"],
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
        }

    def write(
        self, name: str, df: DataFrame, *save_args: str, **options: Any
    ) -> DataFrame:
        """Write ``df`` with `save` and return the table read back from storage."""
        self.save(name, df, *save_args, **options)
        return self.tables[name]

    def write_all(self, tables: Tables) -> None:
        """Write several Parquet tables concurrently with `save`."""
        map_concurrently(
            self._store.spark, lambda name: self.save(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table and return the new rows read back from storage.

        Compaction is tiered: every eight appends are compacted into one folder, every eight of
        those into another, and so on. The folder count and write amplification therefore grow
        logarithmically with the number of appends. The table's first folder is never rewritten.
        """
        if name not in self._entries:
            return self.write(name, df)
        previous_entry = self._entries[name]
        append_count = self.tables.additions(name) + 1
        appended_df = self.write(
            name, df.to(StructType.fromJson(previous_entry["schema"]).toNullable())
        )
        folders = previous_entry["folders"] + self._entries[name]["folders"]
        num_to_compact, tier_size = 1, _COMPACTED_AT_ONCE
        while append_count % tier_size == 0:
            num_to_compact, tier_size = (
                num_to_compact + _COMPACTED_AT_ONCE - 1,
                tier_size * _COMPACTED_AT_ONCE,
            )
        if num_to_compact > 1:
            paths = [
                f"{self._store.root}/{folder}" for folder in folders[-num_to_compact:]
            ]
            compacted_df = self._store.spark.read.schema(appended_df.schema).parquet(
                *paths
            )
            writer = compacted_df.hint("rebalance").write
            writer.parquet(
                f"{self.path}/{name}-compacted", compression=HIGH_COMPRESSION_CODEC
            )
            folders[-num_to_compact:] = [f"{self._folder}/{name}-compacted"]
        self._entries[name] |= {"folders": folders, "additions": append_count}
        return appended_df

    def commit(self, **notes: Any) -> Snapshot:
        return self._store.publish(
            self._version, self._entries, {**self.notes, **notes}
        )


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at a location, which may be a store or a plain folder of Parquet tables."""
    snapshot = Store(spark, location).latest()
    return snapshot if snapshot.version else parquet_tables(spark, location)


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of a table from `open_tables`. The table must not have been appended to."""
    snapshot = Store(spark, location).latest()
    paths = (
        snapshot.paths(name)
        if name in snapshot
        else [parquet_paths(spark, location).get(name)]
    )
    if len(paths) != 1 or paths[0] is None:
        raise MissingInputError(
            f"There is no single folder for the table '{name}' in {location}."
        )
    return paths[0]


def read_cdm_table(spark: SparkSession, warehouse_path: str, name: str) -> DataFrame:
    """Read one table from the latest snapshot of a warehouse."""
    return Store(spark, warehouse_path).open("warehouse")[name]
