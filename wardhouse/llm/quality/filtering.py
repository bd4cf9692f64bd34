"""Quality filtering: two fixed rules, followed by a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.corpus import expand_struct, text_or_empty
from wardhouse.llm.quality.decision_lists import Rule, first_matching_rule, learn_rules
from wardhouse.llm.quality.statistics import feature_columns, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` with ``doc_id`` and ``quality`` (0 is low quality).

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by a
    hash of the ID. Null and conflicting labels are ignored, as are documents that already fail the
    fixed rules. No rules are returned unless both classes are present.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(F.col("worst") == F.col("best"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .select("doc_id", (F.col("best") == 0).alias("junk"))
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = feature_columns()
    rows = (
        _add_statistics(
            labelled, F.xxhash64("doc_id", "text").alias("draw"), F.col("junk")
        )
        .filter(~F.col("base_failed"))
        .select("draw", F.col("junk").cast("double"), *features.values())
        .orderBy("draw")
        .take(max_examples)
    )
    junk_labels, *feature_arrays = (
        np.array([row[1:] for row in rows]).reshape(-1, 1 + len(features)).T
    )
    return learn_rules(dict(zip(features, feature_arrays)), junk_labels > 0)


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the `text_statistics`, ``base_failed``, ``rule`` and ``kept`` per row.

    ``base_failed`` flags texts with fewer than 10 words (including null and empty texts) or with
    more than 20% of their words in repeated n-grams. For all other texts, ``rule`` is the first
    matching rule. ``kept`` is true if neither rejects the row. Runs in one pass without a shuffle.
    """
    return _apply_rules(documents, rules, F.col("doc_id"))


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    evaluated = _apply_rules(documents, rules, F.struct("*").alias("document"))
    return evaluated.filter("kept").select("document.*")


def _add_statistics(documents: DataFrame, *passthrough_columns: Column) -> DataFrame:
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    stats = documents.select(
        *passthrough_columns, expand_struct(text_statistics(text_or_empty()))
    )
    return stats.withColumn("base_failed", base_failed)


def _apply_rules(
    documents: DataFrame, rules: Sequence[Rule], passthrough_column: Column
) -> DataFrame:
    base_passed = ~F.col("base_failed")
    return (
        _add_statistics(documents, passthrough_column)
        .withColumn(
            "rule", F.when(base_passed, first_matching_rule(rules, feature_columns()))
        )
        .withColumn("kept", base_passed & F.col("rule").isNull())
    )
