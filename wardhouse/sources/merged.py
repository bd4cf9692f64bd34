"""Merge-on-read tables that accept incremental changes without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.store import Revision, Snapshot


@dataclass(frozen=True)
class MergedTable:
    """A table stored as appended deltas, which ``merge`` reduces to one row per key.

    ``merge`` must give the same result regardless of how the rows were previously split or merged.
    Once the table holds ``max_parts`` deltas, the next write compacts it into merged form.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 32

    def add(self, revision: Revision, delta_df: DataFrame) -> None:
        """Add a delta, which must already be merged to one row per key."""
        snapshot = revision.tables
        if (
            self.name in snapshot
            and snapshot.additions(self.name) + 1 >= self.max_parts
        ):
            revision.write(
                self.name, self.merge(snapshot[self.name].unionByName(delta_df))
            )
        else:
            revision.append(self.name, delta_df)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's current rows, merging any deltas."""
        df = snapshot[self.name]
        return self.merge(df) if len(snapshot.paths(self.name)) > 1 else df


def upsert_table(name: str, keys: list[str], order_columns: list[str]) -> MergedTable:
    """Define a table that keeps the row with the highest ``order_columns`` values for each key."""

    def keep_latest_per_key(df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*keys, *order_columns)
        ]
        latest_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order_columns, *value_columns)).alias("_row")
        )
        return latest_df.select(*keys, "_row.*").select(*df.columns)

    return MergedTable(name, keep_latest_per_key)


def sum_table(name: str, keys: list[str]) -> MergedTable:
    """Define a table that sums the non-key columns for each key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in df.columns if column not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return MergedTable(name, sum_by_key)
