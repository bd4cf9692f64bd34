"""Validate another site's records and merge its visits into existing observation periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.parsing import is_malformed_date
from wardhouse.operators.cdm import build_observation_periods, compute_person_spans
from wardhouse.operators.profiling import DATE_COLUMNS
from wardhouse.operators.relational import lookup, union_all

# Deduplication keys for tables with an id. Records that match on all these columns are duplicates.
RECORD_KEY_COLUMNS = {
    "patients": (
        "id birthdate deathdate ssn drivers passport first_name last_name marital race ethnicity "
        "gender address city zip"
    ).split(),
    "encounters": "id start stop patient organization encounterclass total_claim_cost".split(),
}
_START = "observation_period_start_date"
_END = "observation_period_end_date"


def validate_dates(table: str, df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to raw records with a malformed date; null for valid records."""
    reasons = [
        F.when(is_malformed_date(name), f"malformed_{name}")
        for name in DATE_COLUMNS[table]
    ]
    return df.withColumn("reason", F.coalesce(*reasons))


def validate_ids(table: str, df: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Deduplicate valid rows from `validate_dates` and flag null, repeated or existing ids."""
    valid_df = (
        df.filter(F.isnull("reason")).select(RECORD_KEY_COLUMNS[table]).distinct()
    )
    id_conflicts = (
        union_all(
            [
                valid_df.select("id"),
                existing_ids.toDF("id").withColumn("taken", F.lit(True)),
            ]
        )
        .groupBy("id")
        .agg(F.count("*").alias("uses"), F.max("taken").alias("taken"))
        .filter(F.col("uses") > 1)
    )
    reason = (
        F.when(F.isnull("id"), "missing_id")
        .when(F.col("taken"), "known_id")
        .when(F.isnotnull("uses"), "repeated_id")
    )
    checked_df = lookup(valid_df, id_conflicts, "id", "left").select(
        *valid_df.columns, reason.alias("reason")
    )
    return union_all([checked_df, df.dropna(subset="reason")])


def extend_observation_periods(
    periods: DataFrame, visits: DataFrame, last_id: int
) -> DataFrame:
    """Upsert observation periods to cover new visits, flagging updated rows as ``changed``."""
    spans = compute_person_spans(visits)
    start = F.least(_START, "new_start")
    end = F.greatest(_END, "new_end")
    is_changed = ~(start.eqNullSafe(F.col(_START)) & end.eqNullSafe(F.col(_END)))
    extended_periods = (
        periods.join(
            spans.toDF("person_id", "new_start", "new_end"), "person_id", "left"
        )
        .withColumns({"changed": is_changed, _START: start, _END: end})
        .select(*periods.columns, "changed")
    )
    new_periods = build_observation_periods(
        spans.join(periods, "person_id", "left_anti"), last_id
    )
    return extended_periods.unionByName(new_periods.withColumn("changed", F.lit(False)))
