"""Helpers for skew-tolerant analysis of per-user event sequences.

A monitoring bot or crawler can produce a third of all events, so a user's events are never sorted
in a single task. Events are deduplicated by aggregation and bucketed into five-minute slots, and
only the per-slot aggregates are combined for each user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from liftline.experiment import TIMESTAMP_COL
from liftline.functions.numbers import MICROS_PER_MINUTE, floor_div


def time_slot(micros_col: str = TIMESTAMP_COL) -> Column:
    """Return the index of the five-minute slot containing a microsecond timestamp."""
    return floor_div(col(micros_col), 5 * MICROS_PER_MINUTE)


def build_spans_around_anchor(
    events: DataFrame, keys: Sequence[str], type_cols: Sequence[str], is_anchor: Column
) -> DataFrame:
    """Aggregate each key's events into time spans entirely before, at or after its anchor.

    ``anchor`` is the timestamp of the key's first event matching ``is_anchor``, a predicate on
    ``type_cols``, or null if none matches. Among matching events, only the first of each type is
    kept. Each span has its events' key and type columns, plus ``first_time`` and ``last_time``.
    A query such as "the last view before the first click" is then a simple aggregate over spans.
    """
    event_time = col(TIMESTAMP_COL)
    deduplicated_df = (
        events.groupBy(*keys, *type_cols, when(~is_anchor, event_time).alias("instant"))
        .agg(F.min(event_time).alias(TIMESTAMP_COL))
        .withColumn("slot", time_slot())
    )
    slot_anchor_time = F.min(when(is_anchor, event_time)).over(
        Window.partitionBy(*keys, "slot")
    )
    spans_df = (
        deduplicated_df.withColumn(
            "side", signum(event_time - slot_anchor_time).cast("int")
        )
        .groupBy(*keys, *type_cols, "slot", "side")
        .agg(
            F.min(event_time).alias("first_time"), F.max(event_time).alias("last_time")
        )
    )
    anchor_time = F.min(when(is_anchor, col("first_time"))).over(
        Window.partitionBy(*keys)
    )
    return spans_df.drop("slot", "side").withColumn("anchor", anchor_time)
