"""Behavioural user segmentation with weighted k-means.

MLlib's k-means ignores weights during initialisation, so it wastes centroids on a few outliers
such as crawlers and monitors. The problem gets worse as the number of users grows.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from liftline import storage
from liftline.experiment import USER_COL
from liftline.models.cells import DistributedTable

COUNTED_EVENTS = {
    "page_views": "page_view",
    "scrolls": "scroll",
    "gallery_opens": "gallery_open",
}
_NUM_TRIALS = 8
_TRIAL_ITERATIONS = 4
_MAX_ITERATIONS = 200

_log = logging.getLogger(__name__)


def cluster_visitors(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's activity counts and ``segment_no``, with segments numbered by increasing activity.

    Users are clustered on log-transformed counts. Users with identical features are aggregated into one
    weighted point, so an iteration is much cheaper than a full scan of the users.
    """
    user_days = (
        events.filter(col(USER_COL).isNotNull())
        .groupBy(USER_COL, "event_date")
        .agg(
            *(
                count_if(col("event_name") == event).alias(name)
                for name, event in COUNTED_EVENTS.items()
            )
        )
    )
    totals = [F.sum(name).alias(name) for name in COUNTED_EVENTS]
    users = storage.checkpoint(
        user_days.groupBy(USER_COL).agg(*totals, count("*").alias("active_days"))
    )
    features = [*COUNTED_EVENTS, "active_days"]
    points = DistributedTable(
        users.groupBy(*(log1p(name).alias(name) for name in features)).count()
    )
    if points.table.isEmpty():
        return users.withColumn("segment_no", lit(0))
    centroids = sorted(
        _run_lloyd_iterations(
            points, _init_centroids(points, num_segments, seed)
        ).tolist(),
        key=sum,
    )
    distances = array(
        *(
            _min_squared_distance([f"log1p({name})" for name in features], [centroid])
            for centroid in centroids
        )
    )
    return users.withColumn(
        "segment_no", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _init_centroids(
    points: DistributedTable, num_segments: int, seed: int
) -> np.ndarray:
    """Run weighted k-means++ for several trials at once. Returns fewer centroids if there are too few points.

    Each point draws an exponential variate with its sampling weight as the rate, and the smallest is selected.
    """
    features, trials = points.table.columns[:-1], [[] for _ in range(_NUM_TRIALS)]
    for step in range(num_segments):
        sample_exprs = []
        for trial, centroids in enumerate(trials):
            uniform = (
                shiftrightunsigned(xxhash64(lit([seed, trial, step]), *features), 12)
                + 0.5
            ) / 2**52
            weight = col("count") * (
                _min_squared_distance(features, centroids) if centroids else 1
            )
            sample_exprs.append(
                min_by(array(*features), try_divide(-log(uniform), weight))
            )
        sampled_points = points.table.agg(*sample_exprs).first()
        if None in tuple(sampled_points):
            break
        trials = [
            [*centroids, point] for centroids, point in zip(trials, sampled_points)
        ]
    return np.array(trials)


def _run_lloyd_iterations(points: DistributedTable, trials: np.ndarray) -> np.ndarray:
    """Run a few iterations of Lloyd's algorithm for all trials, then continue the best one until convergence."""
    for iteration in range(1, _MAX_ITERATIONS + 1):
        sums = points.sum(partial(_compute_cluster_sums, trials))
        if iteration == _TRIAL_ITERATIONS:
            best = [sums[:, :, -1].sum(axis=1).argmin()]
            trials, sums = trials[best], sums[best]
        previous = trials
        trials = np.array(
            [_update_centroids(points, trial_sums) for trial_sums in sums]
        )
        if iteration >= _TRIAL_ITERATIONS and np.allclose(
            trials, previous, rtol=0, atol=1e-9
        ):
            break
    else:
        _log.warning(
            "the segments were still moving after %d iterations", _MAX_ITERATIONS
        )
    return trials[0]


def _update_centroids(points: DistributedTable, sums: np.ndarray) -> list[list[float]]:
    """Return the cluster means, reinitialising each empty cluster at the point farthest from any centroid."""
    features = points.table.columns[:-1]
    centroids = [
        (cluster_sums[:-2] / cluster_sums[-2]).tolist()
        for cluster_sums in sums
        if cluster_sums[-2]
    ]
    while len(centroids) < len(sums):
        centroids.append(
            points.table.agg(
                max_by(array(*features), _min_squared_distance(features, centroids))
            ).first()[0]
        )
    return centroids


def _min_squared_distance(
    coordinates: list[str], centroids: list[list[float]]
) -> Column:
    """Return the squared distance to the nearest centroid."""
    distances = (
        " + ".join(
            f"pow({x} - {value!r}D, 2)" for x, value in zip(coordinates, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array_min(array({', '.join(distances)}))")


def _compute_cluster_sums(trials: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Sum the weighted coordinates, weights and weighted squared distances per trial and cluster."""
    points = cells[:, :-1]
    weights = cells[:, -1]
    sums = []
    for centroids in trials:
        distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
        membership = np.eye(len(centroids))[distances.argmin(axis=1)].T * weights
        sums.append(
            membership
            @ np.column_stack([points, np.ones(len(points)), distances.min(axis=1)])
        )
    return np.array(sums)
