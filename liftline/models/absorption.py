"""Absorption probabilities for a Markov chain that is too large for a single machine.

The success probabilities x solve x = reward + P x. The matrix and vectors stay distributed. The matrix
is partitioned once, with skewed states salted, and each iteration shuffles only the vector and partial sums.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from liftline import storage
from liftline.functions.numbers import sum_if
from liftline.operators.skew import prepare_for_skew_join, with_group_totals

_ANDERSON_DEPTH = 8
_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1_000
_NEGLIGIBLE = 1e-30
_TERMS_PER_SALT = 100_000
_TERMS_PER_TASK = 1_000_000

_log = logging.getLogger(__name__)


def compute_absorption_probabilities(chain: DataFrame) -> DataFrame:
    """Return the probability (``chance``) that each ``state`` ends in success.

    ``chain`` has a ``weight`` for each transition from ``state`` to ``next_state``. A null ``next_state``
    marks absorption, and ``is_success`` gives the outcome. Absorption must be reachable from every state.
    """
    # Self-loops delay absorption but do not affect the outcome.
    transitions = chain.filter(~col("state").eqNullSafe(col("next_state")))
    terms = (
        with_group_totals(
            transitions, ["state"], "next_state", total=(F.sum, col("weight"))
        )
        .filter(col("next_state").isNotNull() | col("is_success"))
        .select("state", "next_state", (col("weight") / col("total")).alias("factor"))
    )
    with storage.temporary_folder(chain.sparkSession, "chain") as temp_dir:
        compressed = _compress_linear_chains(storage.stored(terms, temp_dir), temp_dir)
        salts = compressed.groupBy("next_state").agg(
            ceil(count("*") / _TERMS_PER_SALT).alias("salts")
        )
        rewards = (
            compressed.filter(col("next_state").isNull())
            .groupBy("state")
            .agg(F.sum("factor").alias("reward"))
        )
        states = (
            chain.select("state")
            .distinct()
            .join(salts.toDF("state", "salts"), "state", "left")
        )
        states = states.join(rewards, "state", "left").fillna(
            {"salts": 1, "reward": 0.0}
        )
        matrix = (
            compressed.join(prepare_for_skew_join(salts), "next_state")
            .select(
                "next_state",
                pmod(xxhash64("state"), "salts").alias("salt"),
                "state",
                "factor",
            )
            .repartition(
                math.ceil(compressed.count() / _TERMS_PER_TASK) or 1,
                "next_state",
                "salt",
            )
            .sortWithinPartitions("next_state", "salt")
        )
        with storage.cached(matrix):
            return storage.checkpoint(
                _solve_fixed_point(matrix, storage.stored(states, temp_dir), temp_dir)
            )


def _compress_linear_chains(terms: DataFrame, temp_dir: str) -> DataFrame:
    """Substitute the equations of single-successor states into those of their predecessors.

    Crawlers produce long linear chains of pages that nobody else visits. The solver would advance one
    page per iteration, so this repeatedly halves each chain until none is longer than one page. A term
    with a null ``next_state`` is the reward.
    """
    while True:
        state_summary = terms.groupBy("state").agg(
            count("next_state").alias("successors"),
            F.max("next_state").alias("beyond"),
            sum_if(col("next_state").isNotNull(), "factor").alias("passes"),
            sum_if(col("next_state").isNull(), "factor").alias("reward"),
        )
        lookup = storage.stored(
            state_summary.filter("successors = 1").withColumnRenamed(
                "state", "next_state"
            ),
            temp_dir,
        )
        if (
            lookup.select(col("beyond").alias("next_state"))
            .join(lookup, "next_state", "left_semi")
            .isEmpty()
        ):
            return terms
        successor_term = struct(
            coalesce("beyond", "next_state"),
            col("factor") * coalesce("passes", lit(1.0)),
        )
        reward_term = struct(lit(None), col("factor") * col("reward"))
        substituted = (
            terms.join(lookup, "next_state", "left")
            .select(
                "state",
                inline(array(successor_term, reward_term)).alias(
                    "next_state", "factor"
                ),
            )
            .filter(col("factor") > _NEGLIGIBLE)
            .groupBy("state", "next_state")
            .agg(F.sum("factor").alias("factor"))
        )
        terms = storage.stored(substituted, temp_dir)


def _solve_fixed_point(
    matrix: DataFrame, states: DataFrame, temp_dir: str
) -> DataFrame:
    """Solve the system by fixed-point iteration with Anderson acceleration.

    Each state stores the function values (``images``) and residuals of the last few iterates, latest
    first. The next iterate combines those values using the weights that minimise the combined residual.
    """
    empty_history = array().cast("array<double>")
    vector = states.withColumns(
        {"guess": lit(0.0), "images": empty_history, "residuals": empty_history}
    )
    for iteration in range(_MAX_ITERATIONS):
        depth = min(iteration + 1, _ANDERSON_DEPTH)
        new_value = col("reward") + coalesce("onward", lit(0.0))
        updated = vector.join(
            _multiply_matrix_vector(matrix, vector), "state", "left"
        ).select(
            *states.columns,
            F.slice(array_prepend("images", new_value), 1, depth).alias("images"),
            F.slice(
                array_prepend("residuals", new_value - col("guess")), 1, depth
            ).alias("residuals"),
        )
        vector = storage.stored(updated, temp_dir)
        max_residual, weights = _compute_mixing_weights(vector, depth)
        _log.info("sweep %d leaves a residual of %.1e", iteration + 1, max_residual)
        latest, *history = (col("images")[lag] for lag in range(depth))
        if max_residual < _TOLERANCE:
            return vector.select(
                "state", least(greatest(latest, lit(0.0)), lit(1.0)).alias("chance")
            )
        correction = sum(
            weight * (previous - latest) for weight, previous in zip(weights, history)
        )
        vector = vector.withColumn("guess", latest + correction)
    raise RuntimeError(f"the chain did not settle within {_MAX_ITERATIONS} sweeps")


def _multiply_matrix_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    salted_vector = vector.selectExpr(
        "state AS next_state", "explode(sequence(0, salts - 1)) AS salt", "guess"
    )
    products = matrix.join(salted_vector, ["next_state", "salt"]).groupBy("state")
    return products.agg(F.sum(col("factor") * col("guess")).alias("onward"))


def _compute_mixing_weights(vector: DataFrame, depth: int) -> tuple[float, list[float]]:
    columns = [
        "residuals[0]",
        *(f"(residuals[{lag}] - residuals[0])" for lag in range(1, depth)),
    ]
    products = ", ".join(
        f"coalesce(sum({left} * {right}), 0)" for left in columns for right in columns
    )
    max_residual, flat_gram = vector.selectExpr(
        "coalesce(max(abs(residuals[0])), 0)", f"array({products})"
    ).first()
    gram = np.reshape(flat_gram, (depth, depth))
    scale = np.sqrt(np.diag(gram)[1:]) + _NEGLIGIBLE
    weights = (
        np.linalg.lstsq(
            gram[1:, 1:] / np.outer(scale, scale), -gram[0, 1:] / scale, rcond=1e-12
        )[0]
        / scale
    )
    return max_residual, weights.tolist()
