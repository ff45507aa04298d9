"""The nested event export, stored as Parquet partitioned by ``event_date``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from liftline import storage
from liftline.sources.schemas import WEB_EVENTS, require_schema


def land_days(
    events: DataFrame,
    table_path: str,
    days: Sequence[str] | None = None,
    by_day: bool = False,
) -> None:
    """Write raw events to their ``event_date`` partitions, optionally filtered to ``days``.

    Written partitions are overwritten, so ``events`` must contain all their rows, including late-arriving
    ones. Other partitions are preserved. Rebalancing splits skewed days across tasks and avoids small files
    for low-volume days. Set ``by_day`` to skip this shuffle if the input files are already split by day.
    """
    events = _filter_days(events, days)
    writer = (
        events if by_day else events.hint("rebalance", "event_date")
    ).write.partitionBy("event_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_path
    )


def find_days_with_row_loss(
    events: DataFrame, table_path: str, days: Sequence[str] | None = None
) -> list[str]:
    """Return the stored days whose row count ``land_days`` would reduce, e.g. if given only late-arriving rows."""
    spark = events.sparkSession
    incoming_df = _filter_days(events, days).filter(
        col("event_date").isin(list_stored_days(spark, table_path))
    )
    incoming_counts = dict(incoming_df.groupBy("event_date").count().collect())
    if not incoming_counts:
        return []
    existing_df = _filter_days(read_all_days(spark, table_path), list(incoming_counts))
    return sorted(
        day
        for day, count in existing_df.groupBy("event_date").count().collect()
        if incoming_counts[day] < count
    )


def list_stored_days(spark: SparkSession, table_path: str) -> set[str]:
    """Return the ``event_date`` partition values (YYYYMMDD) under ``table_path``."""
    return {
        path.rpartition("=")[2]
        for path in storage.glob(spark, f"{table_path}/event_date=*")
    }


def read_all_days(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all partitions, adding each row's daily table name as ``table_name``."""
    events = restore_blank_day(spark.read.schema(WEB_EVENTS).parquet(table_path))
    return events.select(
        concat(lit("events_"), "event_date").alias("table_name"), *WEB_EVENTS.names
    )


def read_day(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """Read one day (YYYYMMDD) using partition pruning. A missing day returns no rows."""
    return read_all_days(spark, table_path).filter(col("event_date") == day)


def restore_blank_day(df: DataFrame) -> DataFrame:
    """Replace a null ``event_date`` with an empty string, since Spark stores empty partition values as null."""
    return df.fillna("", "event_date")


def _filter_days(events: DataFrame, days: Sequence[str] | None) -> DataFrame:
    events = require_schema(events, WEB_EVENTS)
    return events if days is None else events.filter(col("event_date").isin(list(days)))
