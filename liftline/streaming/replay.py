"""Backfill a streaming job by replaying historical data in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from liftline import storage
from liftline.streaming.job import LiveJob


def replay(job: LiveJob, history_df: DataFrame, num_runs: int = 2) -> DataFrame:
    """Replay historical data in up to ``num_runs`` chunks and return the job's result.

    The job stops after each chunk and resumes from its checkpoint for the next, as it would
    on a daily schedule. Rows are written to the landing directory unchanged.
    """
    with storage.temporary_folder(job.spark, "landing") as landing_dir:
        for chunk_df in split_by_arrival(history_df, job.arrival_column, num_runs):
            chunk_df.write.mode("append").parquet(landing_dir)
            job.catch_up(landing_dir)
    return job.result()


def split_by_arrival(
    history_df: DataFrame, arrival_column: str, num_periods: int
) -> list[DataFrame]:
    """Split rows into up to ``num_periods`` consecutive arrival periods with roughly equal delivery counts."""
    arrival_time = col(arrival_column)
    period_ends = [
        timestamp_micros(lit(end))
        for end in compute_period_ends(history_df, arrival_column, num_periods)
    ]
    start_conditions = [lit(True), *(arrival_time > end for end in period_ends)]
    return [
        history_df.filter(after_start & (arrival_time <= end))
        for after_start, end in zip(start_conditions, period_ends)
    ]


def compute_period_ends(
    history_df: DataFrame, arrival_column: str, num_periods: int
) -> list[int]:
    """Return the inclusive upper bound of each arrival period, in epoch microseconds."""
    arrivals_df = history_df.select(
        unix_micros(arrival_column).alias("arrival")
    ).distinct()
    percentiles = [(period + 1) / num_periods for period in range(num_periods)]
    boundaries, max_arrival = arrivals_df.agg(
        percentile_approx("arrival", percentiles), F.max("arrival")
    ).first()
    return [] if max_arrival is None else sorted({*boundaries[:-1], max_arrival})
