"""Analysis of review tags and comment terms by version.

Authors can enter free-form tags, so both tags and terms are treated as high-cardinality.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    posexplode,
    product,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.functions.numbers import sum_if
from liftline.functions.text import strip, extract_words
from liftline.operators.feedback import TIME_TO_CONVERT, valid_rating
from liftline.operators.ordering import OrderedGroups
from liftline.operators.significance import round_p_value, with_two_by_two_test

POLARITIES = ["positive", "negative", "neutral"]


def count_tags(reviews: DataFrame) -> DataFrame:
    """Count mentions of each tag, without normalization, and rank the tags within each version."""
    counts_df = (
        reviews.select(VERSION_COL, explode("tags").alias("feedback_tag"))
        .groupBy(VERSION_COL, "feedback_tag")
        .agg(count("*").alias("tag_count"))
    )
    sorted_counts = OrderedGroups.sorted(
        counts_df, [VERSION_COL], [desc("tag_count"), asc_nulls_last("feedback_tag")]
    )
    return (
        sorted_counts.row_number("tag_rank")
        .to_frame()
        .withColumn("tag_rank", col("tag_rank").cast("int"))
    )


def build_dashboard_feed(reviews: DataFrame) -> DataFrame:
    """Explode reviews into one row per tag. Averages over this feed overweight reviews with many tags."""
    return reviews.select("*", posexplode("tags").alias("tag_position", "tag")).select(
        "line_id",
        "tag_position",
        USER_COL,
        VERSION_COL,
        "comment_text",
        "star_rating",
        TIME_TO_CONVERT,
        strip(col("tag")).alias("feedback_tag"),
    )


def run_tag_association_tests(
    reviews: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test whether the share of reviews with each tag differs between the arms."""
    arm_reviews_df = reviews.filter(experiment.is_arm)
    tag_counts_df = (
        arm_reviews_df.select(VERSION_COL, explode(tag_set()).alias("feedback_tag"))
        .groupBy("feedback_tag")
        .agg(*reviews_per_arm(experiment))
    )
    return compare_shares(tag_counts_df, arm_reviews_df, experiment)


def compare_shares(
    counts: DataFrame, reviews: DataFrame, experiment: Experiment
) -> DataFrame:
    """Add ``reviews_a`` and ``reviews_b`` as shares of each arm's ``reviews``, and test their difference."""
    with_totals_df = _with_arm_sizes(counts, reviews, experiment)
    return with_two_by_two_test(
        with_totals_df, ["all.reviews_a", "reviews_a", "all.reviews_b", "reviews_b"]
    ).select(
        *counts.columns,
        try_divide("reviews_a", "all.reviews_a").alias("share_a"),
        try_divide("reviews_b", "all.reviews_b").alias("share_b"),
        "chi2",
        round_p_value("p_value").alias("p_value"),
    )


def find_distinctive_terms(
    reviews: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    min_reviews: int = 5,
) -> DataFrame:
    """Return the smoothed treatment-to-control ratio of the share of comments containing each term."""
    comments_df = reviews.filter(experiment.is_arm & col("comment_text").isNotNull())
    term_stats_df = (
        comments_df.withColumn(
            "term", explode(array_distinct(extract_words(col("comment_text"))))
        )
        .groupBy("term")
        .agg(
            *reviews_per_arm(experiment),
            avg(valid_rating()).alias("average_star_rating"),
        )
        .filter(col("reviews_a") + col("reviews_b") >= min_reviews)
    )
    share_a, share_b = (
        (col(name) + 1) / (col("all")[name] + 2) for name in ("reviews_a", "reviews_b")
    )
    return _with_arm_sizes(term_stats_df, comments_df, experiment).select(
        "term",
        "reviews_a",
        "reviews_b",
        (share_b / share_a).alias("ratio_b_to_a"),
        "average_star_rating",
    )


def count_tags_by_polarity(reviews: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Count positive, negative, neutral and unknown tag mentions per version, ignoring case and padding."""
    normalized_tags = F.filter(
        transform("tags", lambda tag: lower(strip(tag))), lambda tag: tag != ""
    )
    # Normalization removes empty tags, so one empty sentinel per review counts reviews in the same pass.
    mentions_df = (
        reviews.filter(col(VERSION_COL).isNotNull())
        .select(
            VERSION_COL,
            explode(array_union(coalesce(normalized_tags, array()), lit([""]))).alias(
                "tag_name"
            ),
        )
        .groupBy(VERSION_COL, "tag_name")
        .count()
    )
    polarity = col("polarity")
    category = when(
        col("tag_name") != "",
        when(polarity.isin(POLARITIES), polarity).otherwise("unknown"),
    )
    totals_df = (
        mentions_df.join(tag_catalog, "tag_name", "left")
        .groupBy(VERSION_COL)
        .agg(
            sum_if(category.isNull(), "count").alias("reviews"),
            *(
                sum_if(category == name, "count").alias(f"{name}_mentions")
                for name in [*POLARITIES, "unknown"]
            ),
        )
    )
    positive = col("positive_mentions")
    negative = col("negative_mentions")
    return totals_df.withColumn(
        "net_polarity", try_divide(positive - negative, positive + negative)
    )


def find_frequent_tag_sets(
    reviews: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    min_reviews: int = 3,
    min_support: float = 0.002,
) -> DataFrame:
    """Mine frequent tag itemsets of any size from each arm's reviews.

    FP-growth avoids enumerating the subsets of each review's tags. ``lift`` is the ratio of an
    itemset's support to its expected support if the tags were independent.
    """
    baskets_df = reviews.filter(experiment.is_arm).select(
        VERSION_COL, tag_set().alias("items")
    )
    arm_sizes = baskets_df.agg(*reviews_per_arm(experiment)).first()

    def mine_itemsets(version: str, arm_size: int) -> DataFrame:
        min_count = max(min_reviews, math.ceil(Fraction(str(min_support)) * arm_size))
        # Subtract 0.5 so that floating-point error in the support cannot shift the count threshold.
        fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / max(arm_size, 1), 1.0))
        arm_itemsets_df = fp_growth.fit(
            baskets_df.filter(col(VERSION_COL) == version)
        ).freqItemsets
        return arm_itemsets_df.filter(col("freq") >= min_count).select(
            lit(version).alias(VERSION_COL),
            array_sort("items").alias("tag_set"),
            col("freq").alias("reviews"),
            (col("freq") / arm_size).alias("support"),
        )

    control_df, treatment_df = map(mine_itemsets, experiment.arms, arm_sizes)
    itemsets_df = storage.checkpoint(control_df.unionByName(treatment_df))
    tag_support_df = itemsets_df.filter(size("tag_set") == 1).select(
        VERSION_COL, get("tag_set", 0).alias("tag"), col("support").alias("tag_support")
    )
    return (
        itemsets_df.withColumn("tag", explode("tag_set"))
        .join(tag_support_df, [VERSION_COL, "tag"])
        .groupBy(*itemsets_df.columns)
        .agg((col("support") / product("tag_support")).alias("lift"))
    )


def tag_set() -> Column:
    """Return a review's distinct, non-null tags."""
    return coalesce(array_distinct(array_compact("tags")), array())


def reviews_per_arm(experiment: Experiment) -> list[Column]:
    """Return aggregate expressions for the per-arm counts ``reviews_a`` and ``reviews_b``."""
    return [
        count_if(experiment.is_control).alias("reviews_a"),
        count_if(experiment.is_treatment).alias("reviews_b"),
    ]


def _with_arm_sizes(
    df: DataFrame, reviews: DataFrame, experiment: Experiment
) -> DataFrame:
    """Add ``all``, a struct of the ``reviews_a`` and ``reviews_b`` totals across all ``reviews``."""
    return df.withColumn(
        "all", reviews.agg(struct(*reviews_per_arm(experiment))).scalar()
    )
