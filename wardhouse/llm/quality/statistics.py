"""Document-level text statistics, computed with built-in Spark expressions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.llm.corpus import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any repeated 5-gram, including its first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def feature_columns() -> dict[str, Column]:
    """Return the features available to rules, derived from `text_statistics` and never null."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "word_diversity": F.log(F.col("n_distinct_words") + 2)
        / F.log(F.col("n_words") + 2),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "word_count": F.col("n_words").cast("double"),
    }


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates,
            let(_find_repeated_window_starts(windows), _count_covered_words),
        ).otherwise(0)

    def build_window(start: Column) -> Column:
        # Inside a lambda, slice would copy the whole array for every window.
        return F.array_join(
            F.array(*[words[start + k] for k in range(WINDOW_WORDS)]), " "
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_window
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(windows, count_from_windows)
    ).otherwise(0)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start indices of duplicate windows, by comparing sorted neighbours."""

    def keep_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda entry, i: (entry["window"] == F.get(sorted_windows, i - 1)["window"])
            | (entry["window"] == F.get(sorted_windows, i + 1)["window"]),
        )

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.sort_array(let(F.sort_array(indexed_windows), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
