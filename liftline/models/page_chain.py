"""Page navigation modelled as a Markov chain, with purchase and exit as absorbing states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, struct, when

from liftline import storage
from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions import params
from liftline.models.absorption import compute_absorption_probabilities
from liftline.operators.timelines import time_slot
from liftline.operators.visitors import filter_views_and_clicks


def compute_conversion_probabilities(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute the probability of eventually reaching a purchase click from each page, per arm.

    Events are aggregated into transition counts, and the absorption equations are solved by distributed iteration.
    """
    transition_counts = storage.checkpoint(transitions(events, experiment))
    page_totals = transition_counts.groupBy(VERSION_COL, "page").agg(
        F.sum("steps").alias("step_count")
    )
    state = struct(VERSION_COL, "page")
    next_state = struct(VERSION_COL, col("next_page").alias("page"))
    chain = transition_counts.select(
        state.alias("state"),
        when(col("next_page").isNotNull(), next_state).alias("next_state"),
        col("to_purchase").alias("is_success"),
        col("steps").alias("weight"),
    )
    probabilities = page_totals.join(
        compute_absorption_probabilities(chain), state == col("state")
    )
    return probabilities.select(
        VERSION_COL, "page", "step_count", col("chance").alias("conversion_probability")
    )


def transitions(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count the transitions (``steps``) from each page to ``next_page``, which is null for a purchase or exit.

    A path is one user's session in one arm, up to its first click. Paths are partitioned by time slot
    for sorting, so that a very long session, such as a crawler's, is spread across many tasks.
    """
    path_keys = [USER_COL, "session", VERSION_COL]
    enriched_events = events.withColumns(
        {
            "session": params.int_param(params.SESSION_KEY),
            "page": when(experiment.is_view, params.page_url()),
            "is_click": experiment.is_click,
        }
    )
    path_events = (
        filter_views_and_clicks(enriched_events, experiment)
        .filter(
            experiment.is_arm
            & col("session").isNotNull()
            & (col("is_click") | col("page").isNotNull())
        )
        .select(
            struct(*path_keys, time_slot().alias("slot")).alias("piece"),
            TIMESTAMP_COL,
            "is_click",
            "page",
        )
        .distinct()
    )
    # Clicks sort after views with the same timestamp.
    event_key = struct(TIMESTAMP_COL, "is_click", "page")
    path_window = Window.partitionBy(*(col("piece")[name] for name in path_keys))
    segments = (
        path_events.groupBy("piece")
        .agg(
            F.min(event_key).alias("opening"),
            F.min(when(col("is_click"), col(TIMESTAMP_COL))).alias("click"),
        )
        .select(
            "piece",
            lead("opening")
            .over(path_window.orderBy("piece.slot"))
            .alias("next_opening"),
            F.min("click").over(path_window).alias("first_click"),
        )
    )
    segment_window = Window.partitionBy("piece").orderBy(
        TIMESTAMP_COL, "is_click", "page"
    )
    return (
        path_events.join(segments, "piece")
        .withColumn(
            "next", coalesce(lead(event_key).over(segment_window), "next_opening")
        )
        .filter(
            ~col("is_click")
            & (col(TIMESTAMP_COL) <= coalesce("first_click", TIMESTAMP_COL))
        )
        .groupBy(
            col("piece")[VERSION_COL].alias(VERSION_COL),
            "page",
            col("next.page").alias("next_page"),
            coalesce("next.is_click", lit(False)).alias("to_purchase"),
        )
        .agg(count("*").alias("steps"))
    )
