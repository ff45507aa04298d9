"""Build the visitor results table and conversion rates from nested events.

A *visitor* is a (user, version) pair with at least one view. A visitor has *converted* if the user
has a conversion event under any version, at any time. A *subject* is a user whose versioned views
all belong to the control or all to the treatment.

Events are partially aggregated to one row per user and version before the shuffle, so even a user
with a third of all events does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, struct, try_divide, when

from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions.reuse import with_pushdown_barrier


def filter_versioned_events(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Add the version column and drop events without a version.

    Extract other nested fields before this step; after it, Spark would read the whole parent column.
    """
    return events.withColumn(
        VERSION_COL, with_pushdown_barrier(experiment.version)
    ).filter(col(VERSION_COL).isNotNull())


def filter_views_and_clicks(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return versioned view and conversion events with a non-null user ID."""
    return filter_versioned_events(
        events.filter(experiment.is_view_or_click & col(USER_COL).isNotNull()),
        experiment,
    )


def base_events(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build the flat base table with the user, event name and version of every versioned event."""
    return filter_versioned_events(events, experiment).select(
        USER_COL, "event_name", VERSION_COL
    )


def visitors(base: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Return the distinct (user, version) pairs with at least one view."""
    return base.filter(experiment.is_view).select(USER_COL, VERSION_COL).distinct()


def get_converted_users(
    base: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return the distinct users with a conversion event."""
    return base.filter(experiment.is_click).select(USER_COL).distinct()


def visitor_results(
    base: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    within: Sequence[str] = (),
    same_version: bool = False,
) -> DataFrame:
    """Return one row per visitor with an ``is_converted`` flag, using a single scan.

    Views with a null user ID produce one unconverted row per version. ``within`` lists additional
    grouping columns, such as a date; each group is analysed independently. With ``same_version``,
    a click is attributed only to the version it occurred under.
    """
    user_versions_df = (
        base.filter(experiment.is_view_or_click)
        .groupBy(*within, USER_COL, VERSION_COL)
        .agg(
            F.max(experiment.is_view).alias("viewed"),
            F.max(experiment.is_click).alias("clicked"),
        )
    )
    has_clicked = (
        col("clicked")
        if same_version
        else F.max("clicked").over(Window.partitionBy(*within, USER_COL))
    )
    return (
        user_versions_df.withColumn(
            "is_converted", col(USER_COL).isNotNull() & has_clicked
        )
        .filter("viewed")
        .drop("viewed", "clicked")
    )


def build_known_visitor_results(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build visitor results from nested events, excluding rows with a null user ID."""
    return visitor_results(filter_views_and_clicks(events, experiment), experiment)


def conversion_rates(results: DataFrame) -> DataFrame:
    """Return visitors, conversions and conversion rate per version. Null user IDs are not counted."""
    totals_df = results.groupBy(VERSION_COL).agg(
        count(USER_COL).alias("total_visitors"),
        count_if("is_converted").alias("total_conversions"),
    )
    return totals_df.withColumn(
        "conversion_rate", try_divide("total_conversions", "total_visitors")
    )


def count_by_version(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``visitors`` and ``conversions``, grouped by version and the ``by`` columns."""
    return results.groupBy(*by, VERSION_COL).agg(
        count("*").alias("visitors"), count_if("is_converted").alias("conversions")
    )


def count_by_round(
    round_events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute ``count_by_version`` per ``round_id`` for a base table containing multiple tests."""
    valid_df = round_events.filter(
        col(USER_COL).isNotNull() & col(VERSION_COL).isNotNull()
    )
    return count_by_version(
        visitor_results(valid_df, experiment, within=["round_id"]), by=["round_id"]
    )


def aggregate_subjects(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT, /, **metrics: Column
) -> DataFrame:
    """Return one row per subject, with their version and ``metrics`` aggregated over all their events.

    Metrics can reference each event's own ``test_version``, which is null for unversioned events.
    """
    control_bit, treatment_bit, other_bit = 1, 2, 4
    version_bit = (
        when(experiment.is_control, control_bit)
        .when(experiment.is_treatment, treatment_bit)
        .otherwise(other_bit)
    )
    exposure_mask = bit_or(
        when(experiment.is_view & col(VERSION_COL).isNotNull(), version_bit)
    )
    users_df = (
        events.filter(col(USER_COL).isNotNull())
        .withColumn(VERSION_COL, experiment.version)
        .groupBy(USER_COL)
        .agg(
            exposure_mask.alias("kinds_seen"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    version = when(col("kinds_seen") == control_bit, experiment.control).otherwise(
        experiment.treatment
    )
    return users_df.filter(col("kinds_seen").isin(control_bit, treatment_bit)).select(
        USER_COL, version.alias(VERSION_COL), *metrics
    )


def aggregate_subjects_with_first_view(
    events: DataFrame,
    experiment: Experiment,
    attributes: Mapping[str, str],
    /,
    **metrics: Column,
) -> DataFrame:
    """Extend ``aggregate_subjects`` with ``is_converted`` and the first versioned view's time and attributes.

    ``attributes`` maps output columns to event fields. Their values are determined before exposure
    to the page, so the version cannot have influenced them.
    """
    is_versioned = col(VERSION_COL).isNotNull()
    view_struct = struct(
        TIMESTAMP_COL, *(col(field).alias(name) for name, field in attributes.items())
    )
    subjects_df = aggregate_subjects(
        events,
        experiment,
        first_view=F.min(when(experiment.is_view & is_versioned, view_struct)),
        is_converted=F.max(experiment.is_click & is_versioned),
        **metrics,
    )
    return subjects_df.select("*", "first_view.*").drop("first_view")
