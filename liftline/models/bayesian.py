"""Bayesian comparison of versions: probability of being best and expected loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    try_divide,
    when,
)

from liftline.experiment import VERSION_COL
from liftline.functions.distributions import beta_cdf

_GRID_POINTS = 400
# Less than 1e-5 of the posterior mass lies more than this many standard deviations from the mean.
_GRID_HALF_WIDTH = 11


def probability_best(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each version's posterior mean, probability of having the highest rate, and expected loss.

    Rates have independent beta posteriors under a uniform prior. The CDF of the maximum rate is the
    product of the posterior CDFs. It is integrated numerically, so the result has no sampling noise
    and the cost does not grow with the number of visitors.
    """
    version_keys = [*group_cols, VERSION_COL]
    version_window = Window.partitionBy(*version_keys).orderBy("point")
    point_window = Window.partitionBy(*group_cols, "point")
    log_cdf = col("log_cdf")
    log_max_cdf = col("log_top")
    cdfs = (
        _evaluate_posteriors_on_grid(counts, group_cols)
        .withColumn(
            "log_cdf",
            log(greatest(beta_cdf(col("x"), col("a"), col("b")), lit(1e-300))),
        )
        .withColumn("log_top", F.sum(log_cdf).over(point_window))
    )

    def diff(value: Column) -> Column:
        return value - lag(value).over(version_window)

    # "mass" is the probability that the maximum rate falls in a grid cell. It is split across versions
    # in proportion to their contribution to the increase in the log CDF over that cell.
    mass = diff(exp(log_max_cdf))
    cells = cdfs.withColumns(
        {
            "mass": mass,
            "won": mass * try_divide(diff(log_cdf), diff(log_max_cdf)),
            "middle": col("x") - diff(col("x")) / 2,
        }
    )
    prob_best = F.sum("won") / F.sum("mass")
    loss = F.sum(col("mass") * col("middle")) / F.sum("mass") - col("posterior_mean")
    is_single_version = F.max("versions") == 1
    return cells.groupBy(
        *version_keys, "visitors", "conversions", "posterior_mean"
    ).agg(
        when(is_single_version, 1.0)
        .otherwise(least(greatest(prob_best, lit(0.0)), lit(1.0)))
        .alias("probability_best"),
        when(is_single_version, 0.0)
        .otherwise(greatest(loss, lit(0.0)))
        .alias("expected_loss"),
    )


def _evaluate_posteriors_on_grid(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each version into one row per ``point`` of its test's grid, with the rate in ``x``.

    The grid starts at the highest posterior lower bound. The range of every version that can win includes
    that rate, so step sizes that grow with the distance from it resolve both narrow and wide posteriors.
    """
    a = col("conversions") + 1.0
    b = col("visitors") - col("conversions") + 1.0
    mean = a / (a + b)
    half_width = _GRID_HALF_WIDTH * sqrt(mean * (1 - mean) / (a + b + 1))
    group_window = Window.partitionBy(*group_cols)
    bounded = counts.withColumns(
        {
            "a": a,
            "b": b,
            "posterior_mean": mean,
            "versions": count("*").over(group_window),
            "low": greatest(F.max(mean - half_width).over(group_window), lit(0.0)),
            "high": least(F.max(mean + half_width).over(group_window), lit(1.0)),
            "unit": F.min(half_width).over(group_window),
        }
    )
    low, unit = col("low"), col("unit")
    x = low + unit * expm1(
        log1p((col("high") - low) / unit) * col("point") / _GRID_POINTS
    )
    return bounded.withColumn(
        "point", explode(sequence(lit(0), lit(_GRID_POINTS)))
    ).withColumn("x", x)
