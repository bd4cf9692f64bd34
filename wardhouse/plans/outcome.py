"""The result type returned by batch jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wardhouse.operators.relational import create_literal_df
from wardhouse.sources.store import Snapshot


@dataclass(frozen=True)
class JobResult:
    """A job's ``report``, output location and pass/fail status.

    ``findings`` maps titles to DataFrames of issues that need attention.
    """

    report: DataFrame
    location: str
    passed: bool = True
    findings: Mapping[str, DataFrame] = field(default_factory=dict)


def find_stale_folders(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return a finding that lists any folders left by earlier runs in an externally shared store.

    Jobs never delete data, so only the folder in `JobResult.location` is safe to share as is.
    """
    folders = snapshot.store.superseded()
    if not folders:
        return {}
    folders_df = create_literal_df(snapshot.store.spark, zip(folders), "folder string")
    return {"Folders of earlier runs, not to be handed on": folders_df}
