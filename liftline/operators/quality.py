"""Checks of the event export: tracking faults, parameter drift and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, Experiment
from liftline.functions import params
from liftline.functions.numbers import sum_if
from liftline.sources.schemas import WEB_EVENTS, require_schema


def build_quality_report(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Per day, the rows with each fault that would distort the experiment.

    A row repeats another if all but ``landed_at`` is equal. Rows are compared by SHA-256 digest,
    so the shuffle carries 32 bytes in place of each nested event.
    """
    require_schema(events, WEB_EVENTS)
    faults = {
        "null_user_rows": col(USER_COL).isNull(),
        "no_params_rows": params.param_count() == 0,
        "repeated_key_rows": params.has_duplicate_key(),
        "no_session_rows": params.int_param(params.SESSION_KEY).isNull(),
        "unversioned_rows": experiment.is_view_or_click & experiment.version.isNull(),
        "unknown_version_rows": ~experiment.version.isin(experiment.arms),
    }
    content = to_json(
        struct(*(name for name in WEB_EVENTS.names if name != "landed_at"))
    )
    distinct_rows = events.groupBy(
        "event_date",
        unhex(sha2(content, 256)).alias("digest"),
        *(fault.alias(name) for name, fault in faults.items()),
    ).count()
    return distinct_rows.groupBy("event_date").agg(
        F.sum("count").alias("total_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(sum_if(col(name), "count").alias(name) for name in faults),
    )


def profile_params(events: DataFrame) -> DataFrame:
    """Which parameters each event type carries, how often, and in which value field."""
    entries = events.select(
        "event_name",
        col("event_params.key").alias("all_keys"),
        posexplode_outer("event_params").alias("position", "entry"),
    )
    value = col("entry.value")
    is_text = value.string_value.isNotNull()
    is_int = value.int_value.isNotNull()
    is_real = coalesce(value.float_value, value.double_value).isNotNull()
    tallies = {
        # An event counts towards its type's size through its first entry, or its stand-in if it has none.
        "events": coalesce(col("position") == 0, lit(True)),
        "entries": lit(True),
        "events_with_key": array_position("all_keys", col("entry.key"))
        == col("position") + 1,
        "string_entries": is_text,
        "int_entries": is_int,
        "real_entries": is_real,
        "empty_entries": ~(is_text | is_int | is_real),
    }
    per_text = entries.groupBy(
        "event_name",
        col("entry.key").alias("param_key"),
        value.string_value.alias("text"),
    ).agg(*(count_if(condition).alias(name) for name, condition in tallies.items()))
    per_key = per_text.groupBy("event_name", "param_key").agg(
        *(F.sum(name).alias(name) for name in tallies),
        count("text").alias("distinct_strings"),
    )
    coverage = col("events_with_key") / F.sum("events").over(
        Window.partitionBy("event_name")
    )
    return per_key.select(
        "event_name",
        "param_key",
        "entries",
        "events_with_key",
        coverage.alias("coverage"),
        "string_entries",
        "int_entries",
        "real_entries",
        "empty_entries",
        "distinct_strings",
    ).filter(col("param_key").isNotNull())


def compute_late_arrival_restatements(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Each day's rows, viewers and purchasers as they stood after every delivery.

    A user adds to a running distinct count in the delivery that first shows them, so running sums
    give exact counts.
    """
    counted = experiment.is_view_or_click & col(USER_COL).isNotNull()
    arrivals = events.groupBy(
        "event_date",
        "landed_at",
        when(counted, col(USER_COL)).alias("user"),
        when(counted, experiment.is_view).alias("is_view"),
    ).count()
    first_landing = F.min("landed_at").over(
        Window.partitionBy("event_date", "user", "is_view")
    )
    deliveries = (
        arrivals.withColumn("is_first", col("landed_at") == first_landing)
        .groupBy("event_date", "landed_at")
        .agg(
            F.sum("count").alias("rows_added"),
            count_if(col("is_first") & col("is_view")).alias("new_viewers"),
            count_if(col("is_first") & ~col("is_view")).alias("new_purchasers"),
        )
    )
    same_day = Window.partitionBy("event_date")
    so_far = same_day.orderBy("landed_at")
    return deliveries.select(
        "event_date",
        "landed_at",
        "rows_added",
        F.sum("rows_added").over(so_far).alias("rows_so_far"),
        F.sum("new_viewers").over(so_far).alias("viewers_so_far"),
        F.sum("new_purchasers").over(so_far).alias("purchasers_so_far"),
        (F.sum("rows_added").over(so_far) / F.sum("rows_added").over(same_day)).alias(
            "completeness"
        ),
    )
