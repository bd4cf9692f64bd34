"""Exact set similarity join that uses prefix filtering to avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.relational import lookup
from wardhouse.sources.scratch import materialize

_EPSILON = 1e-9


def set_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Return ``left_words, right_words, score`` for all pairs scoring at least ``threshold`` (> 0).

    Both inputs need a ``words`` column of sorted sets. The score is the weighted Jaccard
    similarity: the weight of the intersection divided by the weight of the union. ``weights`` maps
    each ``word`` to a positive integer ``weight``; if omitted, every word has weight 1.

    Each set is sorted by ascending word frequency. For two sets to match, the weight from their
    first shared word onwards must be enough in both to reach the threshold. Only these prefix words
    are used as join keys, so frequent words such as "of" do not generate candidate pairs.
    """
    word_sets = (
        left.select("words", F.lit(True).alias("is_left"))
        .unionByName(right.select("words", F.lit(False).alias("is_left")))
        .distinct()
    )
    tokens = word_sets.withColumn("word", F.explode("words"))
    vocabulary = tokens.groupBy("word").agg(F.count("*").alias("sets"))
    if weights is None:
        vocabulary = vocabulary.withColumn("weight", F.lit(1))
    else:
        vocabulary = vocabulary.join(weights, "word")
    term = F.struct("sets", "word", F.col("weight").cast("long").alias("weight"))
    terms = F.col("terms")
    relaxed_threshold = threshold - _EPSILON
    suffix_weight = _array_sum(
        F.slice(terms["weight"], F.col("pos") + 1, F.size(terms))
    )
    prefixes = materialize(
        lookup(tokens, vocabulary, "word")
        .groupBy("is_left", "words")
        .agg(
            F.sort_array(F.collect_list(term)).alias("terms"),
            F.sum("weight").alias("size"),
        )
        .select("*", F.posexplode(terms["word"]).alias("pos", "word"))
        .filter(suffix_weight >= relaxed_threshold * F.col("size"))
        .select(
            "is_left",
            "word",
            "size",
            terms["word"].alias("ordered"),
            terms["weight"].alias("weights"),
        )
    )
    right_prefixes = prefixes.filter(~F.col("is_left")).select(
        "word", F.col("size").alias("other_size"), F.col("ordered").alias("other")
    )
    intersection_weight = _array_sum(
        F.zip_with(
            "ordered",
            "weights",
            lambda word, weight: F.when(
                F.array_contains("other", word), weight
            ).otherwise(0),
        )
    )
    passes_size_filter = F.least(
        "size", "other_size"
    ) >= relaxed_threshold * F.greatest("size", "other_size")
    is_first_shared_word = F.get(F.array_intersect("ordered", "other"), 0) == F.col(
        "word"
    )
    return (
        prefixes.filter("is_left")
        .join(right_prefixes, "word")
        .filter(passes_size_filter & is_first_shared_word)
        .withColumn("shared", intersection_weight)
        .select(
            F.sort_array("ordered").alias("left_words"),
            F.sort_array("other").alias("right_words"),
            (
                F.col("shared")
                / (F.col("size") + F.col("other_size") - F.col("shared"))
            ).alias("score"),
        )
        .filter(F.col("score") >= threshold)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
