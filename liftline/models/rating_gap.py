"""Per-tag decomposition of the rating gap between experiment arms."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, stddev_pop, when

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators.feedback import valid_rating
from liftline.operators.tags import reviews_per_arm, tag_set

# MLlib regularises every coefficient. Scaling up the version feature makes the penalty on its coefficient negligible.
_UNPENALISED_FEATURE_SCALE = 1e8


def decompose_rating_gap(
    docs: DataFrame, tag_catalog: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each catalogue tag's contribution to the rating gap, or no rows if an arm has no valid rating.

    Ratings are regressed on the version and the tags, with a ridge penalty of 1 on the tag coefficients
    (``star_effect``). A tag's ``gap_part`` is its coefficient times the difference in its share between arms.
    These contributions and ``unexplained_gap`` sum to ``rating_gap`` (treatment minus control).
    """
    rated_reviews = docs.filter(
        experiment.is_arm & valid_rating().isNotNull()
    ).withColumn("tags", tag_set())
    rating = col("star_rating")
    gap_expr = avg(when(experiment.is_treatment, rating)) - avg(
        when(experiment.is_control, rating)
    )
    size_a, size_b, rating_gap, stddev = rated_reviews.agg(
        *reviews_per_arm(experiment), gap_expr, stddev_pop(rating)
    ).first()
    tag_counts = (
        rated_reviews.withColumn("tag_name", explode("tags"))
        .groupBy("tag_name")
        .agg(*reviews_per_arm(experiment))
    )
    tags = storage.checkpoint(
        tag_catalog.join(tag_counts, "tag_name", "left").filter(
            lit(rating_gap is not None)
        )
    )

    used_tags = sorted(
        row.tag_name
        for row in tags.filter("reviews_a IS NOT NULL").select("tag_name").collect()
    )
    # MLlib divides the squared error by the row count and the penalty by the label's standard deviation.
    effects = (
        _fit_tag_effects(
            rated_reviews, used_tags, stddev / (size_a + size_b), experiment
        )
        if used_tags and stddev
        else {}
    )
    effects = docs.sparkSession.createDataFrame(
        list(effects.items()), "tag_name string, star_effect double"
    )
    tag_stats = (
        tags.join(effects, "tag_name", "left")
        .fillna(0)
        .select(
            "tag_name",
            (col("reviews_a") / size_a).alias("share_a"),
            (col("reviews_b") / size_b).alias("share_b"),
            "star_effect",
        )
    )
    contributions = storage.checkpoint(
        tag_stats.withColumn("gap_part", expr("star_effect * (share_b - share_a) + 0"))
    )
    rating_gap = lit(rating_gap).cast("double")
    unexplained_gap = rating_gap - contributions.agg(F.sum("gap_part")).scalar()
    return contributions.withColumns(
        {"unexplained_gap": unexplained_gap, "rating_gap": rating_gap}
    )


def _fit_tag_effects(
    rated_reviews: DataFrame, tags: list[str], reg_param: float, experiment: Experiment
) -> dict[str, float]:
    vectorised = CountVectorizerModel.from_vocabulary(
        tags, "tags", "has_tags"
    ).transform(rated_reviews)
    with_version = vectorised.withColumn(
        "version", experiment.is_treatment.cast("double") * _UNPENALISED_FEATURE_SCALE
    )
    training_data = VectorAssembler(
        inputCols=["has_tags", "version"], outputCol="features"
    ).transform(with_version)
    estimator = LinearRegression(
        labelCol="star_rating",
        regParam=reg_param,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    )
    return dict(zip(tags, estimator.fit(training_data).coefficients.toArray().tolist()))
