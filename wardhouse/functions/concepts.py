"""Standard concept mappings for demographics and visits.

Matching is case-insensitive, but whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse import model
from wardhouse.functions.parsing import as_column


def recode(value: Column | str, mapping: Mapping, default: object = None) -> Column:
    """Look up ``value`` in a small ``mapping``, returning ``default`` if it is unmapped or null."""
    cases = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.call_function("decode", as_column(value), *cases, F.lit(default))


def gender_concept(gender: Column | str) -> Column:
    """Map ``M`` or ``F`` to its concept ID, and anything else to 0."""
    return recode(F.lower(gender), model.GENDER_CONCEPTS, model.UNMAPPED)


def race_concept(race: Column | str) -> Column:
    """Map each of the five standard races to its concept ID, and anything else to 0."""
    return recode(F.lower(race), model.RACE_CONCEPTS, model.UNMAPPED)


def ethnicity_concept(ethnicity: Column | str) -> Column:
    """Map ``hispanic`` or ``nonhispanic`` to its concept ID, and anything else to 0."""
    return recode(F.lower(ethnicity), model.ETHNICITY_CONCEPTS, model.UNMAPPED)


def visit_concept(encounter_class: Column | str) -> Column:
    """Map an encounter class to the inpatient, emergency or (default) outpatient concept ID."""
    return recode(F.lower(encounter_class), model.VISIT_CONCEPTS, model.OUTPATIENT)


def gender_name(gender_concept_id: Column | str) -> Column:
    """Map a gender concept ID to ``male``, ``female`` or ``unknown``."""
    return recode(
        gender_concept_id, {model.MALE: "male", model.FEMALE: "female"}, "unknown"
    )


def is_numeric_type(observation_type: Column | str) -> Column:
    """Return whether an observation is a numeric measurement, or null if its type is null."""
    return F.lower(observation_type) == "numeric"


def is_invalid_vital_sign(code: Column | str, value: Column | str) -> Column:
    """Return whether a measurement is a vital sign with a non-positive value."""
    return as_column(code).isin(*model.VITAL_SIGNS) & (as_column(value) <= 0)
