"""Assignment of users to versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, conv, get, lit, md5, substring

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL
from liftline.operators.ordering import OrderedGroups

NUM_BUCKETS = 100


def get_distinct_users(events: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs."""
    return events.filter(col(USER_COL).isNotNull()).select(USER_COL).distinct()


def assign_by_hash(
    users: DataFrame, salt: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Assign each user a version by hashing their ID into one of 100 buckets.

    The bucket is derived from the MD5 digest of ``<user>:<salt>``, so a web server can reproduce the
    assignment without Spark. Versions get contiguous bucket ranges in proportion to their ``weights``.
    """
    weights = dict.fromkeys(DEFAULT_EXPERIMENT.arms, 1) if weights is None else weights
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    upper_bounds = dict(zip(weights, accumulate(weights.values())))
    bucket_versions = [
        next(
            name
            for name, bound in upper_bounds.items()
            if n * total_weight < bound * NUM_BUCKETS
        )
        for n in range(NUM_BUCKETS)
    ]
    digest = md5(concat(USER_COL, lit(f":{salt}")))
    bucket = (conv(substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS).cast(
        "int"
    )
    return users.withColumn("bucket", bucket).withColumn(
        "assigned_version", get(lit(bucket_versions), "bucket")
    )


def assign_evenly(
    users: DataFrame,
    seed: int = 0,
    versions: Sequence[str] = tuple(DEFAULT_EXPERIMENT.arms),
) -> DataFrame:
    """Assign distinct users to versions round-robin in random order; any remainder goes to the first versions."""
    numbered_users = (
        OrderedGroups.shuffled(users, USER_COL, seed).row_number("turn").to_frame()
    )
    version = get(lit(list(versions)), ((col("turn") - 1) % len(versions)).cast("int"))
    return numbered_users.withColumn("assigned_version", version).drop("turn")
