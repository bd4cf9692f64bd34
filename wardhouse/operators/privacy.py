"""Pseudonymise raw tables for research by key-hashing patient IDs and dropping direct identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError
from wardhouse.functions.identifiers import hmac_pads, hmac_sha256
from wardhouse.functions.parsing import day
from wardhouse.model import PATIENT_TABLES
from wardhouse.operators.relational import create_literal_df, union_all
from wardhouse.sources.tables import Tables

# Allowlist of patient columns, so identifiers added to a future export cannot leak.
RELEASED_PATIENT_COLUMNS = (
    "id birthdate deathdate marital race ethnicity gender".split()
)
MIN_SECRET_BYTES = 16


def pseudonymise(raw: Tables, secret: bytes) -> dict[str, DataFrame]:
    """Replace each patient ID in the six raw tables with its HMAC-SHA256, keyed by ``secret``.

    The key is passed to tasks through a scalar subquery. A literal would appear in query plans and
    leak into event logs.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise InvalidInputError(
            f"The secret must have at least {MIN_SECRET_BYTES} bytes."
        )
    patients = raw["patients"]
    key_df = create_literal_df(
        patients.sparkSession, [hmac_pads(secret)], "inner binary, outer binary"
    )

    def hash_column(df: DataFrame, column: str) -> DataFrame:
        inner_pad, outer_pad = (key_df.select(pad).scalar() for pad in key_df.columns)
        return df.withColumn(column, hmac_sha256(F.col(column), inner_pad, outer_pad))

    released_cols = [
        name for name in patients.columns if name.lower() in RELEASED_PATIENT_COLUMNS
    ]
    return {
        "patients": hash_column(patients.select(*released_cols), "id"),
        **{name: hash_column(raw[name], "patient") for name in PATIENT_TABLES},
    }


def summarise_release(released: Tables) -> DataFrame:
    """Return each released patient with encounter and event counts, joined by pseudonym."""
    counts = (
        union_all(
            released[name]
            .select("patient", F.lit(name == "encounters"))
            .toDF("id", "is_encounter")
            for name in PATIENT_TABLES
        )
        .groupBy("id")
        .agg(
            F.count_if("is_encounter").alias("encounter_count"),
            F.count_if(~F.col("is_encounter")).alias("event_count"),
        )
    )
    return (
        released["patients"]
        .join(counts, "id", "left")
        .select(
            F.col("id").alias("pseudonym"),
            F.year(day("birthdate")).alias("year_of_birth"),
            "gender",
            "encounter_count",
            "event_count",
        )
        .fillna(0, ["encounter_count", "event_count"])
    )
