"""Patient-level models: propensity scores, readmission risk and phenotype clustering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.counting import total
from wardhouse.model import CONDITION, EMERGENCY, INPATIENT
from wardhouse.operators.episodes import readmissions
from wardhouse.operators.learning import (
    fit_kmeans_centroids,
    fit_logistic_regression,
    nearest_centroid,
)
from wardhouse.operators.medians import grouped_median
from wardhouse.operators.relational import lookup, union_all
from wardhouse.operators.studies import with_membership
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize

_HISTORY_FEATURES = ("diagnoses", "admissions", "emergencies", "visits")
STAY_FEATURES = (
    "age_decades",
    "age_unknown",
    "stay_weeks",
    *(f"log_{name}" for name in _HISTORY_FEATURES),
)
_FEATURE_CLIP_LIMIT = 3.0


def cohort_propensity_scores(
    records: Records, cohort: DataFrame, as_of_year: int
) -> DataFrame:
    """Estimate each person's probability of cohort membership from age, gender and visit count."""
    covariates = {
        "age_decades": (as_of_year - F.year("birth_date")) / 10,
        "female": (F.col("gender") == "female").cast("double"),
        "log_visits": F.log1p(F.coalesce("count", F.lit(0))),
    }
    features_df = materialize(
        with_membership(records.patients.dropna(subset="birth_date"), cohort)
        .join(records.all_visits().groupBy("patient").count(), "patient", "left")
        .withColumns(covariates)
        .select("patient", "is_member", *covariates)
    )
    model = fit_logistic_regression(features_df, list(covariates), "is_member")
    return features_df.select(
        "patient", "is_member", model.probability().alias("score")
    )


def build_stay_features(
    records: Records, lookback_days: int | None = 730, max_stay_days: int | None = 21
) -> DataFrame:
    """Return each inpatient stay with its readmission label and `STAY_FEATURES` as of discharge.

    Prior care is counted over the last ``lookback_days``, because lifetime counts grow over time
    and would overestimate the risk of later stays. Length of stay is capped at ``max_stay_days``,
    because longer stays mostly have incorrect end dates and would dominate a linear model. Neither
    limit drops any stays; pass None to disable a limit.
    """
    stays = materialize(readmissions(records))
    visit_type = F.col("visit_concept_id")
    timeline = union_all(
        [
            stays.select("patient", F.col("discharge_date").alias("day")),
            records.all_events(CONDITION).select(
                "patient", F.col("start_date").alias("day"), F.lit(1).alias("diagnoses")
            ),
            records.all_visits().select(
                "patient",
                F.col("start_date").alias("day"),
                (visit_type == INPATIENT).cast("int").alias("admissions"),
                (visit_type == EMERGENCY).cast("int").alias("emergencies"),
                F.lit(1).alias("visits"),
            ),
        ]
    )
    patient_window = Window.partitionBy("patient").orderBy(F.unix_date("day"))
    lookback_window = (
        patient_window
        if lookback_days is None
        else patient_window.rangeBetween(-lookback_days, 0)
    )
    history = (
        timeline.dropna(subset="day")
        .groupBy("patient", "day")
        .agg(*[total(name).alias(name) for name in _HISTORY_FEATURES])
        .select(
            "patient",
            F.col("day").alias("discharge_date"),
            *[
                F.log1p(F.sum(name).over(lookback_window)).alias(f"log_{name}")
                for name in _HISTORY_FEATURES
            ],
        )
    )
    has_valid_age = F.coalesce(
        F.col("birth_date") <= F.col("discharge_date"), F.lit(False)
    )
    age = F.when(
        has_valid_age, F.year("discharge_date") - F.year("birth_date")
    ).otherwise(0)
    length_of_stay = F.datediff("discharge_date", "admission_date")
    capped_days = F.least(length_of_stay, F.lit(max_stay_days))
    return (
        lookup(stays, history, ["patient", "discharge_date"])
        .join(records.patients, "patient")
        .withColumns(
            {
                "age_decades": age / 10,
                "age_unknown": (~has_valid_age).cast("double"),
                "stay_weeks": capped_days / 7,
            }
        )
        .select("encounter", "discharge_date", "readmitted", *STAY_FEATURES)
    )


def patient_clusters(
    records: Records,
    features: Mapping[str, str],
    num_clusters: int = 4,
    num_runs: int = 4,
) -> DataFrame:
    """Cluster patients with all ``features`` (name to measurement code) by their median values.

    Distances use z-scores clipped to [-3, 3], so that a few data entry errors do not form their
    own cluster.
    """
    readings = records.all_readings().filter(F.col("code").isin(*features.values()))
    medians = grouped_median(readings, ["patient", "code"], "value_as_number")
    pivot_exprs = [
        F.max(F.when(F.col("code") == code, F.col("median"))).alias(name)
        for name, code in features.items()
    ]
    features_df = materialize(
        records.known(medians.groupBy("patient").agg(*pivot_exprs).dropna())
    )
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features
    }
    feature_stats = features_df.agg(
        *[F.struct(F.avg(name), stddevs[name]) for name in features]
    ).first()
    z_scores = {}
    for name, (mean, stddev) in zip(features, feature_stats):
        z_score = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        clipped = F.greatest(
            F.least(z_score, F.lit(_FEATURE_CLIP_LIMIT)), F.lit(-_FEATURE_CLIP_LIMIT)
        )
        z_scores[f"_{name}_score"] = clipped
    scaled_df = features_df.withColumns(z_scores)
    centroids = fit_kmeans_centroids(
        scaled_df, "patient", list(z_scores), num_clusters, num_runs
    )
    return scaled_df.select(
        *features_df.columns,
        nearest_centroid(list(z_scores), centroids).alias("cluster"),
    )
