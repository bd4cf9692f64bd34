"""Helpers for configuring a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Caller and cluster SQL settings override the defaults."""
    conf = SparkConf().setAll(list({**STARTUP_CONFIG, **(settings or {})}.items()))
    spark = SparkSession.builder.appName("wardhouse").config(conf=conf).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not active_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions run inside the block, and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to all items concurrently and return the results keyed by item.

    Submitting all jobs at once keeps executors busy while one job waits on straggler tasks.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run distinct actions with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
