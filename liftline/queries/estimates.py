"""Approximate queries that trade accuracy for a single low-cost pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators import sketches
from liftline.sources.tables import read_table, replace_table


def approx_event_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day and overall."""
    return sketches.build_approx_overview(read_table(spark, data_dir, "web_events"))


def rolling_reach_sketches(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Write daily audience sketches per version and use them to estimate weekly and cumulative reach."""
    daily_sketches = sketches.build_daily_audience_sketches(
        read_table(spark, data_dir, "web_events"), experiment
    )
    output_dir = tables_dir or storage.generate_folder_path(spark, "reach")
    return sketches.estimate_rolling_reach(
        replace_table(daily_sketches, f"{output_dir}/audience_sketches")
    )


def approx_engagement_quantiles(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate the median and tail quantiles of engagement time per version and device."""
    return sketches.engagement_quantiles(
        read_table(spark, data_dir, "web_events"), experiment
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and page URLs that account for the most traffic."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "web_events"))
