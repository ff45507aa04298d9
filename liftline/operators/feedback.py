"""Rating statistics and significance tests for typed review records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.functions.distributions import normal_two_sided_tail
from liftline.functions.numbers import finite
from liftline.operators.ordering import OrderedGroups
from liftline.operators.significance import round_p_value

TIME_TO_CONVERT = "time_to_convert_seconds"


def valid_rating() -> Column:
    """Return the star rating if it is within the form's range of 1 to 5, otherwise null."""
    return when(col("star_rating").between(1, 5), col("star_rating"))


def summarise_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating, mean time to convert and review count per version."""
    return reviews.groupBy(VERSION_COL).agg(
        avg("star_rating").alias("average_star_rating"),
        avg(TIME_TO_CONVERT).alias("average_conversion_time"),
        count("*").alias("total_reviews"),
    )


def compute_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per version and rating, with the exact median and 90th percentile of time to convert.

    Quantiles come from cumulative counts over the distinct times, so no task has to hold an entire group.
    """
    group_cols = [VERSION_COL, "star_rating"]
    time_counts = reviews.groupBy(
        *group_cols, finite(col(TIME_TO_CONVERT)).alias("seconds")
    ).count()
    non_null_count = when(col("seconds").isNotNull(), col("count"))
    cumulative_counts = (
        OrderedGroups.sorted(time_counts, group_cols, ["seconds"])
        .running_sum("up_to", non_null_count, total="timed")
        .to_frame()
    )
    group_stats = cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("reviews"),
        _quantile(0.5).alias("median_seconds"),
        _quantile(0.9).alias("p90_seconds"),
    )
    share = col("reviews") / F.sum("reviews").over(Window.partitionBy(VERSION_COL))
    return group_stats.select(
        *group_cols,
        "reviews",
        share.alias("review_share"),
        "median_seconds",
        "p90_seconds",
    )


def _quantile(q: float) -> Column:
    position = q * (col("timed") - 1)
    lower = F.min(when(col("up_to") > floor(position), col("seconds")))
    upper = F.min(when(col("up_to") > ceil(position), col("seconds")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def run_mann_whitney_tests(
    reviews: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run Mann-Whitney U tests comparing ratings and times to convert between the two arms.

    U counts the pairs in which the treatment value is larger, with ties counting as half. To avoid
    a cross join, a cumulative count gives the number of control values below each distinct value.
    """
    metrics = {
        "star_rating": valid_rating(),
        TIME_TO_CONVERT: when(col(TIME_TO_CONVERT) >= 0, finite(col(TIME_TO_CONVERT))),
    }
    value_counts = (
        reviews.filter(experiment.is_arm)
        .select(
            VERSION_COL,
            *(value.cast("double").alias(name) for name, value in metrics.items()),
        )
        .unpivot(VERSION_COL, list(metrics), "metric", "value")
        .filter(col("value").isNotNull())
        .groupBy("metric", "value")
        .agg(
            count_if(experiment.is_control).alias("in_a"),
            count_if(experiment.is_treatment).alias("in_b"),
        )
    )
    count_a = col("in_a")
    count_b = col("in_b")
    value = col("value")
    metric_stats = (
        OrderedGroups.sorted(value_counts, ["metric"], ["value"])
        .running_sum("a_up_to", count_a)
        .to_frame()
        .groupBy("metric")
        .agg(
            F.sum(count_a).alias("n_a"),
            F.sum(count_b).alias("n_b"),
            try_divide(F.sum(count_a * value), F.sum(count_a)).alias("mean_a"),
            try_divide(F.sum(count_b * value), F.sum(count_b)).alias("mean_b"),
            F.sum(count_b * (col("a_up_to") - count_a / 2)).alias("u_statistic"),
            F.sum(F.pow(count_a + count_b, 3) - (count_a + count_b)).alias("ties"),
            count("*").alias("distinct_values"),
        )
    )
    metric_names = reviews.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(metrics))).alias("metric")
    )
    num_pairs = col("n_a").cast("double") * col("n_b")
    sample_size = (col("n_a") + col("n_b")).cast("double")
    variance = (
        num_pairs
        / 12
        * (sample_size + 1 - col("ties") / (sample_size * (sample_size - 1)))
    )
    z = when(
        (num_pairs > 0) & (col("distinct_values") > 1),
        (col("u_statistic") - num_pairs / 2) / sqrt(variance),
    )
    return (
        metric_names.join(metric_stats, "metric", "left")
        .fillna(0, ["n_a", "n_b", "u_statistic"])
        .select("metric", "n_a", "n_b", "mean_a", "mean_b", "u_statistic", z.alias("z"))
        .withColumn("p_value", round_p_value(normal_two_sided_tail(col("z"))))
    )
