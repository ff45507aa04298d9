"""Treatment effect on conversion, adjusted for device, traffic medium and pre-experiment activity."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log1p,
    struct,
)

from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.models.cells import DistributedTable
from liftline.operators.visitors import aggregate_subjects

_MAX_ITERATIONS = 60
_MAX_STEP_LENGTH = 2.0


def estimate_adjusted_effect(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Fit an unpenalised logistic regression of subject-level conversion and return one row per term.

    Subjects with identical covariates are aggregated into one cell before fitting. Coefficients and
    standard errors are null if the likelihood has no unique finite maximum, a case that MLlib's solvers
    would mask through regularisation or an iteration limit.
    """

    def any_true(condition: Column) -> Column:
        return coalesce(F.max(condition), lit(False))

    subjects = aggregate_subjects(
        events,
        experiment,
        is_converted=any_true(experiment.is_click & col(VERSION_COL).isNotNull()),
        mobile=any_true(col("device.category") == "mobile"),
        email=any_true(col("traffic_source.medium") == "email"),
        cpc=any_true(col("traffic_source.medium") == "cpc"),
        earlier_views=count_if(experiment.is_view & experiment.is_before_start),
    )
    terms = {
        "intercept": lit(1.0),
        "version_b": experiment.is_treatment,
        "mobile": col("mobile"),
        "email": col("email"),
        "cpc": col("cpc"),
        "prior_views": log1p("earlier_views"),
    }
    cells = subjects.groupBy(*(value.alias(name) for name, value in terms.items())).agg(
        count("*").alias("subjects"), count_if("is_converted").alias("conversions")
    )
    estimates = fit_logistic(DistributedTable(cells), len(terms)) or [
        (None, None)
    ] * len(terms)
    rows = array(
        *(
            struct(*map(lit, (term, *estimate)))
            for term, estimate in zip(terms, estimates)
        )
    )
    typed_rows = rows.cast(
        "array<struct<term: string, coefficient: double, std_error: double>>"
    )
    return events.sparkSession.range(1, numPartitions=1).select(inline(typed_rows))


def fit_logistic(
    cells: DistributedTable, num_features: int
) -> list[tuple[float, float]] | None:
    """Fit by Newton's method on cells of ``num_features`` covariates, a sample size and a success count.

    Returns each coefficient with its standard error, or None if collinear covariates make the
    information matrix singular or separation prevents convergence.
    """
    coefficients = np.zeros(num_features)
    for _ in range(_MAX_ITERATIONS):
        sums = cells.sum(partial(_score_and_information, coefficients))
        score, information = sums[0], sums[1:]
        if np.linalg.matrix_rank(information, rtol=1e-13) < num_features:
            return None
        step = np.linalg.solve(information, score)
        step_length = np.abs(step).max()
        coefficients = coefficients + step / max(1.0, step_length / _MAX_STEP_LENGTH)
        if step_length < 1e-9:
            return list(
                zip(
                    coefficients.tolist(),
                    np.sqrt(np.diag(np.linalg.inv(information))).tolist(),
                )
            )
    return None


def _score_and_information(coefficients: np.ndarray, cells: np.ndarray) -> np.ndarray:
    design = cells[:, :-2]
    size = cells[:, -2]
    successes = cells[:, -1]
    log_odds = design @ coefficients
    success_rate = np.exp(-np.logaddexp(0, -log_odds))
    failure_rate = np.exp(-np.logaddexp(0, log_odds))
    residual = successes * failure_rate - (size - successes) * success_rate
    return np.vstack(
        [residual @ design, (design.T * (size * success_rate * failure_rate)) @ design]
    )
