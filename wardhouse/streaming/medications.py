"""Streaming jobs for the medications feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.sources.store import Revision
from wardhouse.streaming.feeds import StoreSink, deduplicate_feed

DISTINCT_MEDICATIONS = "distinct_medications"


def stream_distinct_medications(
    medications: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Append deduplicated rows to `DISTINCT_MEDICATIONS`, however late the duplicates arrive."""

    def append_batch(revision: Revision, batch_df: DataFrame) -> None:
        revision.append(DISTINCT_MEDICATIONS, batch_df)

    return sink.start(
        DISTINCT_MEDICATIONS, deduplicate_feed(medications), append_batch, stateful=True
    )
