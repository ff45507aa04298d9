"""Probability distribution functions missing from Spark SQL.

They call the Commons Math library that ships with Spark. A call costs about a microsecond more
than a built-in function, so apply them to aggregated rows rather than to events, and project them
into a column before aggregating over them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when

# Standard normal quantiles for 95% two-sided confidence and for 80% power.
Z_95 = 1.959964
Z_POWER_80 = 0.841621


def chi_squared_tail(statistic: Column, dof: Column | int = 1) -> Column:
    """Return the chi-squared upper-tail probability of ``statistic``, or null where undefined."""
    dof = lit(dof)
    return when(
        (statistic >= 0) & (dof > 0),
        _special("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_squared_tail(z * z)


def log_factorial(n: Column) -> Column:
    """Return the natural logarithm of n!, or null if ``n`` is negative."""
    return when(n >= 0, _special("Gamma", "logGamma", n + 1))


def beta_cdf(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the CDF of the beta distribution with shape parameters ``a`` and ``b`` at ``x``."""
    return (
        when(x <= 0, 0.0)
        .when(x >= 1, 1.0)
        .when(x < 1, _special("Beta", "regularizedBeta", x, a, b))
    )


def _special(class_name: str, method: str, *arguments: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return java_method(
        java_class, lit(method), *(value.cast("double") for value in arguments)
    ).cast("double")
