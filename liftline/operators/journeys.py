"""User journey analysis: sessions, funnels, time to convert and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lit,
    posexplode,
    product,
    struct,
    try_divide,
    when,
)

from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions import params
from liftline.functions.numbers import MICROS_PER_MINUTE, floor_div, utc_date
from liftline.operators.timelines import build_spans_around_anchor, time_slot
from liftline.operators.visitors import filter_versioned_events, filter_views_and_clicks

SCROLL_EVENT = "scroll"


def activity_counts(experiment: Experiment) -> list[Column]:
    """Return aggregate expressions for ``event_rows``, ``page_views`` and ``purchase_clicks``."""
    return [
        count("*").alias("event_rows"),
        count_if(experiment.is_view).alias("page_views"),
        count_if(experiment.is_click).alias("purchase_clicks"),
    ]


def build_session_facts(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build one row per user and session ID, with its time range, activity, version and landing page."""

    def earliest_non_null(col_name: str) -> Column:
        return F.min(when(col(col_name).isNotNull(), struct(TIMESTAMP_COL, col_name)))[
            col_name
        ].alias(col_name)

    flattened_events = events.filter(col(USER_COL).isNotNull()).select(
        USER_COL,
        TIMESTAMP_COL,
        "event_name",
        params.int_param(params.SESSION_KEY).alias("ga_session_id"),
        params.int_param(params.ENGAGEMENT_KEY).alias("engagement"),
        experiment.version.alias(VERSION_COL),
        when(experiment.is_view, params.string_param(params.PAGE_KEY)).alias(
            "landing_page"
        ),
    )
    return (
        flattened_events.filter(col("ga_session_id").isNotNull())
        .groupBy(USER_COL, "ga_session_id")
        .agg(
            F.min(TIMESTAMP_COL).alias("started"),
            F.max(TIMESTAMP_COL).alias("ended"),
            *activity_counts(experiment),
            coalesce(F.sum("engagement"), lit(0)).alias("engagement_msec"),
            earliest_non_null(VERSION_COL),
            earliest_non_null("landing_page"),
        )
    )


def conversion_funnel(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    middle_event: str = SCROLL_EVENT,
) -> DataFrame:
    """Count users per version at each step of the ordered funnel: view, ``middle_event``, click."""
    steps = [experiment.view_event, middle_event, experiment.conversion_event]
    event_name = col("event_name")
    funnel_events = filter_versioned_events(
        events.filter(event_name.isin(steps) & col(USER_COL).isNotNull()), experiment
    )
    user_step_times = (
        build_spans_around_anchor(
            funnel_events, [USER_COL, VERSION_COL], ["event_name"], experiment.is_view
        )
        .filter(col("first_time") >= col("anchor"))
        .groupBy(USER_COL, VERSION_COL)
        .agg(
            F.min(when(event_name == middle_event, col("first_time"))).alias(
                "middle_time"
            ),
            F.max(when(experiment.is_click, col("last_time"))).alias("last_click"),
        )
    )
    step_counts = array(
        count("*"),
        count("middle_time"),
        count_if(col("last_click") >= col("middle_time")),
    )
    per_step = (
        user_step_times.groupBy(VERSION_COL)
        .agg(step_counts.alias("reached"))
        .select("*", posexplode("reached"))
    )
    return per_step.select(
        VERSION_COL,
        (col("pos") + 1).alias("step_no"),
        get(lit(steps), "pos").alias("step_name"),
        col("col").alias("users_reached"),
        (col("col") / get("reached", 0)).alias("share_of_first"),
        try_divide("col", get("reached", col("pos") - 1)).alias("share_of_previous"),
    )


def estimate_time_to_convert(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each version's cumulative conversion rate by elapsed minutes.

    Visitors who have not clicked are right-censored at the last versioned event.
    """
    study_end = (
        filter_versioned_events(events, experiment).agg(F.max(TIMESTAMP_COL)).scalar()
    )
    elapsed_minutes = floor_div(
        coalesce("next_click", study_end) - col(TIMESTAMP_COL), MICROS_PER_MINUTE
    )
    durations = (
        _first_views_with_next_click(events, experiment)
        .withColumn("elapsed_minutes", elapsed_minutes)
        .groupBy(VERSION_COL, "elapsed_minutes")
        .agg(count("*").alias("ended"), count("next_click").alias("conversions"))
    )
    # Window partitions stay small: each version has at most one row per minute of the study.
    version_window = Window.partitionBy(VERSION_COL)
    at_risk = F.sum("ended").over(version_window.orderBy(desc("elapsed_minutes")))
    survival = product(1 - col("conversions") / col("at_risk")).over(
        version_window.orderBy("elapsed_minutes")
    )
    return (
        durations.select(
            VERSION_COL, "elapsed_minutes", at_risk.alias("at_risk"), "conversions"
        )
        .filter(col("conversions") > 0)
        .withColumn("converted_share", 1 - survival)
    )


def _first_views_with_next_click(
    events: DataFrame, experiment: Experiment
) -> DataFrame:
    """Return the first view per user and version, with the user's first click at or after it."""
    first_views_and_clicks = (
        filter_views_and_clicks(events, experiment)
        .groupBy(
            USER_COL,
            when(experiment.is_view, col(VERSION_COL)).alias(VERSION_COL),
            when(experiment.is_click, col(TIMESTAMP_COL)).alias("next_click"),
        )
        .agg(F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL))
        .withColumn("slot", time_slot())
    )

    def backfill_next_click(df: DataFrame, *partition_cols: str) -> DataFrame:
        backfill_window = Window.partitionBy(*partition_cols).orderBy(
            desc(TIMESTAMP_COL)
        )
        return df.withColumn("next_click", F.min("next_click").over(backfill_window))

    # Clicks have a null version here, so this keeps the first views and each time slot's first click.
    per_slot = (
        backfill_next_click(first_views_and_clicks, USER_COL, "slot")
        .groupBy(USER_COL, "slot", VERSION_COL)
        .agg(
            F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            F.min("next_click").alias("next_click"),
        )
    )
    return backfill_next_click(per_slot, USER_COL).filter(col(VERSION_COL).isNotNull())


def compute_cohort_retention(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute active users, purchasers and retention by version, first-view date and day offset."""
    day = col("day")
    daily_activity = (
        filter_versioned_events(events.filter(col(USER_COL).isNotNull()), experiment)
        .groupBy(USER_COL, VERSION_COL, utc_date(col(TIMESTAMP_COL)).alias("day"))
        .agg(
            F.max(experiment.is_view).alias("viewed"),
            F.max(experiment.is_click).alias("clicked"),
        )
        .repartition(USER_COL)
    )
    # Each user now has at most one row per version and day, and belongs to at most one cohort per version.
    first_view_day = F.min(when(col("viewed"), day)).over(
        Window.partitionBy(USER_COL, VERSION_COL)
    )
    cohort_activity = (
        daily_activity.withColumn(
            "joins",
            when(day == first_view_day, struct(VERSION_COL, day.alias("cohort_day"))),
        )
        .withColumn("cohorts", collect_list("joins").over(Window.partitionBy(USER_COL)))
        .select(USER_COL, day, "clicked", inline("cohorts"))
        .filter(day >= col("cohort_day"))
        .groupBy(
            USER_COL,
            VERSION_COL,
            "cohort_day",
            datediff(day, "cohort_day").alias("day_offset"),
        )
        .agg(F.max("clicked").alias("clicked"))
    )
    cohort_counts = cohort_activity.groupBy(
        VERSION_COL, "cohort_day", "day_offset"
    ).agg(count("*").alias("active_users"), count_if("clicked").alias("purchasers"))
    # Every cohort member is active on day 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy(VERSION_COL, "cohort_day")
    )
    return cohort_counts.select(
        VERSION_COL,
        "cohort_day",
        "day_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        "purchasers",
        (col("active_users") / cohort_size).alias("retention"),
    )
