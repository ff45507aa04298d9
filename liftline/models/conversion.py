"""Conversion models: overall propensity and uplift between versions.

Both are ridge logistic regressions on features known at a subject's first versioned view. Identical
subjects are aggregated into weighted rows and categorical features are hashed, so neither the
optimisation cost nor the model size grows with the number of subjects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, when

from liftline import storage
from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions.numbers import MICROS_PER_DAY, MICROS_PER_HOUR
from liftline.models.holdout import is_holdout
from liftline.operators.visitors import aggregate_subjects_with_first_view

_HASH_BUCKETS = 1 << 12
# Ridge penalty, expressed as the standard deviation of a normal prior on each log-odds coefficient.
_PRIOR_STDDEV = 0.4


def conversion_propensity(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Predict each subject's conversion probability from medium, device, version and prior visits."""
    first_seen = F.min(when(~experiment.is_click, col(TIMESTAMP_COL)))
    subjects = _build_subject_features(events, experiment, first_seen=first_seen)
    tenure = col(TIMESTAMP_COL) - col("first_seen")
    features = {
        "medium": col("medium"),
        "device": col("category"),
        "device and version": concat_ws("/", "category", VERSION_COL),
        "known for": when(tenure >= MICROS_PER_DAY, "days")
        .when(tenure >= MICROS_PER_HOUR, "hours")
        .otherwise("minutes"),
    }
    scored = _ConversionRateModel(subjects, features).predict(subjects, "score")
    return scored.select(USER_COL, "is_holdout", "is_converted", "score")


def version_uplift(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Predict each subject's conversion probability under both arms, and the treatment uplift."""
    subjects = _build_subject_features(
        events.filter(experiment.is_view_or_click), experiment
    )
    features = {
        "version": col("shown"),
        "medium": col("medium"),
        "device": col("category"),
        "medium and version": concat_ws("/", "medium", "shown"),
        "device and version": concat_ws("/", "category", "shown"),
    }
    model = _ConversionRateModel(
        subjects.withColumn("shown", col(VERSION_COL)), features
    )
    for version, output_col in zip(experiment.arms, ("rate_a", "rate_b")):
        subjects = model.predict(subjects.withColumn("shown", lit(version)), output_col)
    uplift = col("rate_b") - col("rate_a")
    return subjects.select(
        USER_COL,
        VERSION_COL,
        "is_holdout",
        "is_converted",
        "rate_a",
        "rate_b",
        uplift.alias("uplift"),
    )


def _build_subject_features(
    events: DataFrame, experiment: Experiment, **aggregations: Column
) -> DataFrame:
    attributes = {"category": "device.category", "medium": "traffic_source.medium"}
    subjects = aggregate_subjects_with_first_view(
        events, experiment, attributes, **aggregations
    )
    return storage.checkpoint(subjects.withColumn("is_holdout", is_holdout(USER_COL)))


class _ConversionRateModel:
    """Models the probability of ``is_converted`` from categorical features, trained on non-holdout subjects."""

    def __init__(self, subjects: DataFrame, features: Mapping[str, Column]) -> None:
        self._categories = array(
            *(concat_ws("=", lit(name), value) for name, value in features.items())
        )
        self._hasher = HashingTF(
            inputCol="categories", outputCol="features", numFeatures=_HASH_BUCKETS
        )
        label = col("is_converted").cast("double").alias("label")
        cells = (
            subjects.filter("NOT is_holdout")
            .groupBy(self._categories.alias("categories"), label)
            .count()
        )
        cells = storage.checkpoint(cells)
        train_size, conversions = (
            cells.agg(F.sum("count"), F.sum(col("count") * col("label")))
            .fillna(0)
            .first()
        )
        self._base_rate = (conversions + 0.5) / (train_size + 1)
        self._model = None
        if 0 < conversions < train_size:
            penalty = 1 / (_PRIOR_STDDEV**2 * train_size)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=penalty,
                standardization=False,
                maxIter=50,
                tol=1e-5,
            )
            self._model = estimator.fit(self._hasher.transform(cells))

    def predict(self, subjects: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. It is constant unless training saw both classes."""
        if self._model is None:
            return subjects.withColumn(output_col, lit(self._base_rate))
        scored = self._model.transform(
            self._hasher.transform(subjects.withColumn("categories", self._categories))
        )
        return scored.select(
            *subjects.columns, vector_to_array("probability")[1].alias(output_col)
        )
