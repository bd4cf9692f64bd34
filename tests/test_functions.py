"""Test column expressions against expected values from plain Python."""

import hashlib
import hmac
import math
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardhouse.functions import concepts
from wardhouse.functions.identifiers import (
    digest_to_uuid,
    hmac_pads,
    hmac_sha256,
    md5_digest,
)
from wardhouse.functions.parsing import day, is_finite, is_malformed_date, parse_number
from wardhouse.functions.text import (
    contains_term,
    strip_whitespace,
    extract_distinct_words,
)
from wardhouse.operators.relational import create_literal_df


def assert_evaluates_to(spark, expression, expected: dict):
    input_df = create_literal_df(spark, zip(expected), "text string")
    assert_same_rows(input_df.select("text", expression).collect(), expected.items())


def test_day_requires_valid_date_in_first_ten_characters(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "2020-03-01T23:30:00-09:00": date(2020, 3, 1),
        "0999-12-31 and more": date(999, 12, 31),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [None, "", "2020", "2020-03", "2021-02-29", "2020-3-001"]
    invalid += ["0000-01-01", "２020-01-01"]
    invalid += ["2020-01-5 ", "2020-01-5T10", "2020-1 -05", "2020-01- 5", "+020-01-05"]
    assert_evaluates_to(spark, day("text"), valid | dict.fromkeys(invalid))


def test_is_malformed_date_ignores_null_and_empty_strings(spark):
    expected = {
        None: False,
        "": False,
        "2020-01-01": False,
        " ": True,
        "1971-02-30": True,
    }
    assert_evaluates_to(spark, is_malformed_date("text"), expected)


def test_parse_number_accepts_only_decimals_nan_and_infinity(spark):
    valid = {
        " -1.5e2 ": -150.0,
        ".5": 0.5,
        "+5.": 5.0,
        "nAn": math.nan,
        "-Inf": -math.inf,
    }
    invalid = [
        None,
        "",
        "1d",
        "2f",
        "7,2",
        "<5",
        "0x1p3",
        "1e",
        "5\n",
        "\t5",
        "1 0",
        "infinit",
    ]
    invalid += ["1d5", "1e1e1", "1_0", "1.2.3", "1\n1"]
    assert_evaluates_to(spark, parse_number("text"), valid | dict.fromkeys(invalid))


def test_is_finite_excludes_nan_and_infinities(spark):
    expected = {"1e308": True, "1e999": False, "nan": False, "-inf": False, "x": None}
    assert_evaluates_to(spark, is_finite(parse_number("text")), expected)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (concepts.gender_concept, {"M": 8507, "f": 8532, " F": 0, None: 0}),
        (
            concepts.race_concept,
            {"White": 8527, "black": 8516, "ASIAN": 8515, "other": 0},
        ),
        (concepts.race_concept, {"native": 8657, "hawaiian": 8557, None: 0}),
        (
            concepts.ethnicity_concept,
            {"Hispanic": 38003563, "nonhispanic": 38003564, "": 0},
        ),
        (
            concepts.visit_concept,
            {"Inpatient": 9201, "urgentcare": 9203, "snf": 9202, None: 9202},
        ),
    ],
)
def test_concept_mapping_ignores_case_but_not_whitespace(spark, function, expected):
    assert_evaluates_to(spark, function("text"), expected)


def test_contains_term_treats_only_percent_and_underscore_as_wildcards(spark):
    label = F.lit("Gêne (30%) a\\b.c\nend")
    matching = ["GÊNE", "(30%)", "g%end", "c_end", "a\\b", "", "%", "e%e"]
    non_matching = [
        "a.b",
        "g.*end",
        "\\%x",
        "[a]",
        "end%gêne",
        "d_",
        "\\Q",
        "$",
        "e%e%e",
    ]
    expected = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_evaluates_to(spark, contains_term(label, F.col("text")), expected)


def test_contains_term_avoids_catastrophic_backtracking(spark):
    assert_evaluates_to(
        spark, contains_term(F.lit("a" * 600), F.col("text")), {"%a" * 40 + "b": False}
    )


def test_strip_whitespace_and_extract_distinct_words(spark):
    assert_evaluates_to(
        spark, strip_whitespace("text"), {" \ta b\u00a0\n": "a b", "\u2003": ""}
    )
    assert_evaluates_to(
        spark,
        extract_distinct_words("text"),
        {"Gêne, GÊNE n°3_b": ["3", "b", "gêne", "n"], "(!)": []},
    )


def test_digest_to_uuid_returns_version_3_uuid(spark):
    digest_df = spark.range(1).select(md5_digest(F.lit("Patient/1")).alias("digest"))
    (uuid_str,) = digest_df.select(digest_to_uuid("digest")).first()
    parsed = uuid.UUID(uuid_str)
    assert (str(parsed), parsed.version, parsed.variant) == (uuid_str, 3, uuid.RFC_4122)


# These secrets are dummy values used only for this test.
@pytest.mark.parametrize("secret", [b"short", b"k" * 64, b"long" * 40])
def test_hmac_matches_standard_library(spark, secret):
    expected = {
        t: hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in ("", "pé")
    }
    pads = map(F.lit, hmac_pads(secret))
    assert_evaluates_to(
        spark, hmac_sha256(F.col("text"), *pads), expected | {None: None}
    )
