"""Streaming job that sessionizes the cohort request log into an audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.operators.episodes import assign_episodes
from wardhouse.operators.requests import is_allowed_operation
from wardhouse.sources.merged import MergedTable
from wardhouse.sources.store import Revision
from wardhouse.streaming.feeds import StoreSink, deduplicate_feed

SESSION_GAP = "30 minutes"


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each requester's sessions that are at most `SESSION_GAP` apart.

    Sessions that start in the same tumbling window of that length always merge. Pre-aggregating
    them limits skew: the window function sees one row per time bucket, even for the busiest
    requester.
    """
    start = F.min("start").alias("start")
    end = F.max("end").alias("end")
    counts = [F.sum(name).alias(name) for name in ("request_count", "disallowed_count")]
    preaggregated_df = (
        sessions.withColumnsRenamed({"session_start": "start", "session_end": "end"})
        .groupBy("requester", F.window("start", SESSION_GAP))
        .agg(start, end, *counts)
    )
    return (
        assign_episodes(
            preaggregated_df, ["requester"], F.expr(f"INTERVAL {SESSION_GAP}")
        )
        .groupBy("requester", "episode")
        .agg(start, end, *counts)
        .drop("episode")
        .withColumnsRenamed({"start": "session_start", "end": "session_end"})
    )


REQUEST_SESSIONS = MergedTable("request_sessions", merge_sessions)


def stream_request_audit(requests: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Sessionize each micro-batch's new requests and add the sessions to `REQUEST_SESSIONS`.

    They are merged with earlier sessions on read, so a late request can bridge two sessions.
    """

    def add_batch_sessions(revision: Revision, new_requests: DataFrame) -> None:
        single_request_sessions = new_requests.select(
            "requester",
            F.col("requested_at").alias("session_start"),
            F.col("requested_at").alias("session_end"),
            F.lit(1).alias("request_count"),
            (~F.col("allowed")).cast("int").alias("disallowed_count"),
        )
        REQUEST_SESSIONS.add(revision, merge_sessions(single_request_sessions))

    request_log = requests.dropna(subset="requester").select(
        "request_id",
        "requester",
        "requested_at",
        is_allowed_operation("operation").alias("allowed"),
    )
    return sink.start(
        REQUEST_SESSIONS.name,
        deduplicate_feed(request_log),
        add_batch_sessions,
        stateful=True,
    )
