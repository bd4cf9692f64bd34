"""Train a readmission model and score later stays with the persisted model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.learning import LogisticModel, fit_logistic_regression
from wardhouse.operators.patient_models import STAY_FEATURES
from wardhouse.sources.store import Store

_MODEL_METADATA_KEY = "readmission_model"


def train_readmission_model(
    stays: DataFrame, discharged_before: date, model_store_path: str
) -> LogisticModel:
    """Fit the model on stays discharged before the cutoff and publish it as a new version.

    ``stays`` is the output of `build_stay_features`. The cutoff should be 30 days before the end
    of the data, so that every outcome is known.
    """
    training_df = stays.filter(F.col("discharge_date") < discharged_before)
    model = fit_logistic_regression(training_df, STAY_FEATURES, "readmitted")
    metadata = {
        "intercept": model.intercept,
        "weights": model.weights,
        "discharged_before": discharged_before.isoformat(),
    }
    Store(stays.sparkSession, model_store_path).amend().commit(
        **{_MODEL_METADATA_KEY: metadata}
    )
    return model


def score_stays(
    stays: DataFrame, discharged_from: date, model_store_path: str
) -> DataFrame:
    """Predict readmission ``risk`` with the latest model, from ``discharged_from`` onward."""
    metadata = (
        Store(stays.sparkSession, model_store_path)
        .open("readmission model")
        .notes[_MODEL_METADATA_KEY]
    )
    model = LogisticModel(metadata["intercept"], metadata["weights"])
    scoring_df = stays.filter(F.col("discharge_date") >= discharged_from)
    return scoring_df.select(
        "encounter", "readmitted", model.probability().alias("risk")
    )
