"""Closed-form statistics for conversion counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, lit, sqrt, try_divide, when

from liftline.functions.distributions import Z_95, Z_POWER_80


def two_by_two_chi_squared(
    n_a: Column, successes_a: Column, n_b: Column, successes_b: Column
) -> Column:
    """Compute Pearson's chi-squared statistic with Yates' correction; null if a marginal total is zero.

    All four cells of a 2x2 contingency table have the same absolute deviation from their expected
    counts, so it is computed only once.
    """
    n_a, successes_a, n_b, successes_b = (
        count.cast("double") for count in (n_a, successes_a, n_b, successes_b)
    )
    n = n_a + n_b
    successes = successes_a + successes_b
    deviation = greatest(F.abs(successes_a * n_b - successes_b * n_a) - n / 2, lit(0.0))
    return try_divide(n * F.pow(deviation, 2), n_a * n_b * successes * (n - successes))


def rate_variance(rate: Column, n: Column) -> Column:
    """Compute the sampling variance of a rate observed over ``n`` trials."""
    return try_divide(rate * (1 - rate), n)


def wilson_interval(rate: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Compute the Wilson score interval, which stays within [0, 1] even with few conversions."""
    correction = z * z / n
    centre = rate + correction / 2
    margin = z * sqrt((rate * (1 - rate) + correction / 4) / n)
    return (centre - margin) / (1 + correction), (centre + margin) / (1 + correction)


def required_sample_size(baseline: Column, target: Column) -> Column:
    """Compute the visitors per version needed to detect the rate difference at 5% significance and 80% power."""
    pooled_rate = (baseline + target) / 2
    null_stddev = sqrt(2 * pooled_rate * (1 - pooled_rate))
    alternative_stddev = sqrt(baseline * (1 - baseline) + target * (1 - target))
    sample_size = F.pow(
        Z_95 * null_stddev + Z_POWER_80 * alternative_stddev, 2
    ) / F.pow(target - baseline, 2)
    return when((baseline > 0) & (target < 1), ceil(sample_size))
