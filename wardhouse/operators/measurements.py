"""Statistics over finite measurement values, grouped by code and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.medians import grouped_median
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize

SERIES_KEYS = ["code", "unit"]
DAYS_PER_YEAR = 365.25
_VALUE_COLUMN = "value_as_number"


def measurement_summary_by_unit(records: Records) -> DataFrame:
    """Compute summary statistics and the exact median per code and unit to expose mixed units."""
    readings = records.all_readings()
    series_stats = grouped_median(
        records.known(readings),
        SERIES_KEYS,
        _VALUE_COLUMN,
        F.avg(_VALUE_COLUMN).alias("mean"),
        F.stddev_samp(_VALUE_COLUMN).alias("stddev"),
        F.min(_VALUE_COLUMN).alias("min_value"),
        F.max(_VALUE_COLUMN).alias("max_value"),
    )
    patient_counts = (
        records.known(readings.select("patient", *SERIES_KEYS).distinct())
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("patient_count"))
    )
    return series_stats.join(patient_counts, SERIES_KEYS).select(
        *SERIES_KEYS,
        "n",
        "patient_count",
        "mean",
        "stddev",
        "min_value",
        "median",
        "max_value",
    )


def measurement_outliers(records: Records, threshold: float = 4.0) -> DataFrame:
    """Return measurements whose absolute z-score within their series exceeds ``threshold``."""
    readings = records.all_readings()
    series_stats = materialize(
        records.known(readings)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.avg(_VALUE_COLUMN).alias("mean"),
            F.stddev_samp(_VALUE_COLUMN).alias("stddev"),
            # Merging partial aggregates can give even a constant series a tiny non-zero stddev.
            (F.min(_VALUE_COLUMN) < F.max(_VALUE_COLUMN)).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("stddev") > 0))
    )
    scored_df = readings.join(series_stats, SERIES_KEYS).select(
        "patient",
        *SERIES_KEYS,
        F.col("start_date").alias("measurement_date"),
        _VALUE_COLUMN,
        ((F.col(_VALUE_COLUMN) - F.col("mean")) / F.col("stddev")).alias("z_score"),
    )
    return records.known(
        scored_df.filter((F.abs("z_score") > threshold) & ~F.isnan("z_score"))
    )


def measurement_age_model(records: Records, min_values: int = 30) -> DataFrame:
    """Regress value on age (OLS) per series with at least ``min_values`` rows and two ages."""
    readings_with_age = (
        records.all_readings()
        .join(records.patients, "patient")
        .withColumn("age", F.datediff("start_date", "birth_date") / DAYS_PER_YEAR)
        .filter(F.col("age").isNotNull())
    )
    moments = readings_with_age.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n"),
        (F.min("age") < F.max("age")).alias("ages_differ"),
        F.avg("age").alias("mean_age"),
        F.avg(_VALUE_COLUMN).alias("mean_value"),
        F.var_pop("age").alias("age_variance"),
        F.var_pop(_VALUE_COLUMN).alias("value_variance"),
        F.covar_pop("age", _VALUE_COLUMN).alias("covariance"),
    )
    slope = F.try_divide("covariance", "age_variance")
    residual_variance = F.greatest(
        F.col("value_variance") - slope * F.col("covariance"), F.lit(0.0)
    )
    return moments.filter((F.col("n") >= min_values) & F.col("ages_differ")).select(
        *SERIES_KEYS,
        "n",
        slope.alias("slope"),
        (F.col("mean_value") - slope * F.col("mean_age")).alias("intercept"),
        F.sqrt(residual_variance).alias("rmse"),
    )
