"""Empirical-Bayes click rates for pages with few viewers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.functions import params
from liftline.models.cells import DistributedTable
from liftline.operators.visitors import filter_views_and_clicks

# Bounds on the prior strength (a + b), its effective sample size in viewers.
STRENGTH_RANGE = (1.0, 10_000.0)
_GRID_POINTS = 33
_REFINEMENTS = 7


def estimate_shrunk_page_rates(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate each page's click rate (clickers / viewers), shrunk towards a beta prior fitted to its arm's pages."""
    page_counts = storage.checkpoint(
        filter_views_and_clicks(
            events.withColumn("page", params.page_url()), experiment
        )
        .filter(experiment.is_arm & col("page").isNotNull())
        .groupBy(VERSION_COL, "page", USER_COL)
        .agg(
            F.max(experiment.is_view).alias("viewed"),
            F.max(experiment.is_click).alias("clicked"),
        )
        .filter("viewed")
        .groupBy(VERSION_COL, "page")
        .agg(count("*").alias("viewers"), count_if("clicked").alias("clickers"))
    )
    cells = DistributedTable(
        page_counts.groupBy(
            experiment.is_treatment.alias("arm"), "viewers", "clickers"
        ).count()
    )
    control_rate, treatment_rate = (
        (col("clickers") + a) / (col("viewers") + (a + b)) for a, b in fit_priors(cells)
    )
    return page_counts.withColumn(
        "shrunk_rate",
        when(experiment.is_control, control_rate).otherwise(treatment_rate),
    )


def fit_priors(cells: DistributedTable, num_arms: int = 2) -> list[tuple[float, float]]:
    """Fit each arm's (a, b) by maximising the beta-binomial likelihood of cells (arm, viewers, clickers, pages).

    For a fixed strength a+b, the log likelihood is concave in the mean. It may not be concave in the
    strength, which is found by a grid search refined around the gradient's sign change. All arms share
    each pass over the cells. If no viewers or all viewers in an arm click, there is no variation to
    fit and the prior is (0, 0).
    """
    viewers, clickers = cells.sum(
        lambda rows: rows[:, 1:3].T
        @ (rows[:, 3:] * (rows[:, :1] == np.arange(num_arms)))
    )
    priors = [(0.0, 0.0)] * num_arms
    arms_to_fit = np.flatnonzero((0 < clickers) & (clickers < viewers))
    if not len(arms_to_fit):
        return priors
    row_idx = np.arange(len(arms_to_fit))
    strengths = np.tile(
        np.geomspace(*STRENGTH_RANGE, _GRID_POINTS), (len(arms_to_fit), 1)
    )
    pooled_rates = np.broadcast_to(
        (clickers[arms_to_fit] / viewers[arms_to_fit])[:, None], strengths.shape
    )
    means, log_likelihoods, _ = _compute_profile_likelihood(
        cells, arms_to_fit, strengths, pooled_rates
    )
    best_idx = log_likelihoods.argmax(axis=1)
    for _ in range(_REFINEMENTS):
        low = strengths[row_idx, np.maximum(best_idx - 1, 0)]
        high = strengths[row_idx, np.minimum(best_idx + 1, _GRID_POINTS - 1)]
        refined_grid = np.geomspace(low, high, _GRID_POINTS, axis=1)
        means, _, gradients = _compute_profile_likelihood(
            cells,
            arms_to_fit,
            refined_grid,
            np.array(list(map(np.interp, refined_grid, strengths, means))),
        )
        gradients[:, -1] = 0
        strengths = refined_grid
        best_idx = np.argmax(gradients <= 0, axis=1)
    for arm, mean, strength in zip(
        arms_to_fit,
        means[row_idx, best_idx].tolist(),
        strengths[row_idx, best_idx].tolist(),
    ):
        priors[arm] = mean * strength, (1 - mean) * strength
    return priors


def _compute_profile_likelihood(
    cells: DistributedTable, arms: np.ndarray, strengths: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the optimal mean, its log likelihood and the strength gradient for each arm and strength."""

    def compute_terms(rows: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                _compute_likelihood_terms(*arm_params, rows)
                for arm_params in zip(arms, strengths, means)
            ],
            axis=1,
        )

    for _ in range(100):
        log_likelihood, grad_mean, curvature, grad_strength = cells.sum(compute_terms)
        # Newton step, clipped to at most 90% of the distance to 0 or 1.
        updated_means = np.clip(
            means - grad_mean / curvature, means / 10, 1 - (1 - means) / 10
        )
        if np.allclose(updated_means, means, rtol=1e-11, atol=0):
            break
        means = updated_means
    return means, log_likelihood, grad_strength


def _compute_likelihood_terms(
    arm: int, strengths: np.ndarray, means: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    _, viewers, clickers, num_pages = cells[cells[:, 0] == arm].T

    def sum_log_rising_factorials(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
        unique_counts, inverse_idx = np.unique(counts, return_inverse=True)
        log_gamma_diff = _log_gamma(start[:, None] + unique_counts) - _log_gamma(
            start[:, None]
        )
        return log_gamma_diff @ np.bincount(inverse_idx, num_pages)

    a = sum_log_rising_factorials(strengths * means, clickers)
    b = sum_log_rising_factorials(strengths * (1 - means), viewers - clickers)
    normaliser = sum_log_rising_factorials(strengths, viewers)
    grad_strength = means * a[1] + (1 - means) * b[1] - normaliser[1]
    return np.array(
        [
            a[0] + b[0] - normaliser[0],
            strengths * (a[1] - b[1]),
            strengths**2 * (a[2] + b[2]),
            grad_strength,
        ]
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function, up to a constant, and its first two derivatives.

    Evaluates Stirling's series at x + 16, then shifts back to x using the gamma recurrence relation.
    """
    factors = x[..., None] + np.arange(16)
    y = x + 16
    value = (
        (y - 0.5) * np.log(y)
        - y
        + 1 / (12 * y)
        - 1 / (360 * y**3)
        + 1 / (1260 * y**5)
        - 1 / (1680 * y**7)
    )
    digamma = (
        np.log(y)
        - 1 / (2 * y)
        - 1 / (12 * y**2)
        + 1 / (120 * y**4)
        - 1 / (252 * y**6)
        + 1 / (240 * y**8)
    )
    trigamma = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5)
    return np.array(
        [
            value - np.log(factors).sum(-1),
            digamma - (1 / factors).sum(-1),
            trigamma + (1 / factors**2).sum(-1),
        ]
    )
