"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardhouse.queries import (
    cohorts,
    fhir,
    persons,
    quality,
    streams,
    studies,
    vocabulary,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        warehouse,
        cohorts,
        vocabulary,
        quality,
        fhir,
        persons,
        studies,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
