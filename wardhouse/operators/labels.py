"""Build and search the code-to-label dictionary. The model tables store only codes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import contains_term
from wardhouse.model import raw_table_name
from wardhouse.operators.relational import lookup, union_all
from wardhouse.sources.tables import Tables, optional_string_column

SEARCHED_TABLES = ("conditions", "observations")
_NGRAM_LENGTH = 3


def build_label_dictionary(
    raw: Tables, tables: Iterable[str] = SEARCHED_TABLES
) -> DataFrame:
    """Return distinct ``source_table, code, description`` from all raw rows, even dropped ones."""
    return union_all(
        raw[name].select(
            F.lit(raw_table_name(name)).alias("source_table"),
            F.col("code").alias("code"),
            optional_string_column(raw[name], "description"),
        )
        for name in tables
    ).distinct()


def attach_labels(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels on ``code``, replacing the description and giving one row per event and label."""
    return events.drop("description").join(labels, "code")


def match_labels(labels: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one ``term, code, description`` row per label and search term it contains."""
    matches = [
        F.when(contains_term("description", F.lit(t)), t) for t in dict.fromkeys(terms)
    ]
    matched_terms = F.array_compact(F.array(*matches).cast("array<string>"))
    return labels.select(F.explode(matched_terms).alias("term"), "code", "description")


def match_term_table(labels: DataFrame, terms: DataFrame) -> DataFrame:
    """Match labels like `match_labels`, against a DataFrame with any number of ``term`` values.

    A label can contain a term only if it contains all of the term's wildcard-free n-grams. An
    inverted index therefore limits each term's candidates to labels with its rarest n-gram of up
    to three characters. Wildcard-only terms just require a minimum length and are joined on that.
    """
    terms = terms.select("term").distinct()
    postings = labels.select(
        "code", "description", F.explode(_ngrams("description")).alias("gram")
    )
    label_counts = postings.groupBy("gram").agg(F.count("*").alias("labels"))
    term_ngrams = terms.withColumn("gram", F.explode(_ngrams("term"))).filter(
        ~F.col("gram").rlike("[%_]")
    )
    rarest_ngrams = (
        lookup(term_ngrams, label_counts, "gram", "left")
        .groupBy("term")
        .agg(
            F.min(F.struct(F.coalesce("labels", F.lit(0)), "gram"))["gram"].alias(
                "gram"
            )
        )
    )
    # Force a sort-merge join: Spark sizes the postings like the labels and would broadcast them.
    candidates = rarest_ngrams.join(postings.hint("merge"), "gram")
    ngram_matches = candidates.filter(contains_term("description", F.col("term"))).drop(
        "gram"
    )
    return ngram_matches.unionByName(_match_by_length(labels, terms))


def _match_by_length(labels: DataFrame, terms: DataFrame) -> DataFrame:
    """Match wildcard-only terms by minimum length. The join produces no false positives."""
    wildcard_terms = terms.filter(F.translate("term", "%_", "") == "")
    min_lengths = wildcard_terms.withColumn(
        "length", F.length(F.replace("term", F.lit("%")))
    )
    prefix_lengths = F.explode(F.sequence(F.lit(0), F.length(F.lower("description"))))
    return min_lengths.join(
        labels.withColumn("length", prefix_lengths), "length"
    ).select("term", "code", "description")


def _ngrams(text_col: str) -> Column:
    """Return all distinct lowercase substrings of 1 to `_NGRAM_LENGTH` characters."""
    ngrams_by_length = [
        F.regexp_extract_all(F.lower(text_col), F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(1, _NGRAM_LENGTH + 1)
    ]
    return F.array_distinct(F.concat(*ngrams_by_length))
