"""Bootstrap confidence intervals for revenue per subject, which is too skewed for a normal approximation."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, Experiment
from liftline.functions.numbers import sum_if
from liftline.operators.scorecard import revenue
from liftline.operators.visitors import aggregate_subjects

BUYERS_PER_BLOCK = 4_000


def bootstrap_revenue_intervals(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    num_replicates: int = 2_000,
    seed: int = 0,
    buyers_per_block: int = BUYERS_PER_BLOCK,
) -> DataFrame:
    """Estimate mean click revenue per subject for each arm and their difference, with percentile intervals.

    Subjects are hash-partitioned into blocks, and each block is resampled with replacement in its own
    task. Blocks of this size are similar enough that the distribution matches resampling the full dataset.
    Subjects with no revenue are shuffled as a single count per block.
    """
    views_and_clicks = events.where(experiment.is_view_or_click)
    subjects = storage.checkpoint(
        aggregate_subjects(views_and_clicks, experiment, revenue=revenue(experiment))
    )
    is_buyer = col("revenue") != 0
    num_blocks = max(1, math.ceil(subjects.where(is_buyer).count() / buyers_per_block))
    totals = (
        subjects.groupBy(
            experiment.is_treatment.alias("is_treatment"),
            pmod(xxhash64(USER_COL), lit(num_blocks)).alias("block"),
            when(is_buyer, col(USER_COL)).alias("buyer"),
        )
        .agg(count("*").alias("subjects"), F.max("revenue").alias("revenue"))
        .groupBy("is_treatment", "block")
        .applyInPandas(
            lambda key, block: _resample(
                np.random.default_rng([seed, *map(int, key)]), num_replicates, block
            ),
            "is_treatment boolean, replicate long, subjects long, revenue double",
        )
    )
    in_a = ~col("is_treatment")
    in_b = col("is_treatment")
    size_a = sum_if(in_a, "subjects")
    size_b = sum_if(in_b, "subjects")
    mean_a = try_divide(sum_if(in_a, "revenue"), size_a)
    mean_b = try_divide(sum_if(in_b, "revenue"), size_b)
    measures = [
        struct(lit(name).alias("measure"), size.alias("subjects"), value.alias("value"))
        for name, size, value in (
            (experiment.control, size_a, mean_a),
            (experiment.treatment, size_b, mean_b),
            ("difference", size_a + size_b, mean_b - mean_a),
        )
    ]
    quantile = partial(percentile, when(col("replicate") > 0, col("value")))
    return (
        totals.groupBy("replicate")
        .agg(inline(array(*measures)))
        .where(col("value").isNotNull())
        .groupBy("measure", "subjects")
        .agg(
            F.max(when(col("replicate") == 0, col("value"))).alias("estimate"),
            quantile(experiment.alpha / 2).alias("ci_low"),
            quantile(1 - experiment.alpha / 2).alias("ci_high"),
        )
    )


def _resample(
    rng: np.random.Generator, num_replicates: int, block: pd.DataFrame
) -> pd.DataFrame:
    """Return a block's total revenue for the observed data (replicate 0) and for each resample."""
    revenues = block.dropna(subset="buyer").sort_values("buyer")["revenue"].to_numpy()
    size = int(block["subjects"].sum())
    buyer_counts = rng.binomial(size, len(revenues) / size, num_replicates)
    totals = [
        revenues.sum(),
        *(rng.choice(revenues, num_buyers).sum() for num_buyers in buyer_counts),
    ]
    arm = block["is_treatment"].iloc[0]
    return pd.DataFrame(
        {
            "is_treatment": arm,
            "replicate": range(len(totals)),
            "subjects": size,
            "revenue": totals,
        }
    )
