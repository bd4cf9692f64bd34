"""String expressions for searching and tokenizing labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_METACHARACTERS = r"[\\.\[\]{}()*+?^$|]"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def contains_term(label: Column | str, term: Column) -> Column:
    """Return whether a label contains a search term, ignoring case.

    In the term, ``%`` matches any substring and ``_`` matches one character; all other characters
    are literal. Each segment between ``%`` wildcards is an atomic group that matches at its first
    occurrence, so unlike with ``LIKE``, a malicious term cannot cause catastrophic backtracking.
    """
    escaped_term = F.regexp_replace(F.lower(term), _REGEX_METACHARACTERS, r"\\$0")
    pattern = F.replace(
        F.translate(escaped_term, "_", "."), F.lit("%"), F.lit(")(?>.*?")
    )
    return F.regexp_like(
        F.lower(label), F.concat(F.lit(r"(?s)\A(?>.*?"), pattern, F.lit(")"))
    )


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in ``text`` as a sorted array."""
    tokens = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return F.sort_array(
        F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))
    )
