"""Recommend a design, with supporting metrics, from raw events and JSON exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.functions.numbers import sum_if
from liftline.operators import documents, significance, visitors
from liftline.sources import schemas, stage
from liftline.sources.tables import replace_table

_COUNT_COLUMNS = [
    "total_visitors",
    "total_reviews",
    "positive_mentions",
    "negative_mentions",
]


def recommend_design(
    spark: SparkSession,
    events_path: str,
    feedback_path: str,
    tag_catalog_path: str,
    output_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Overwrite the ``recommendation`` and ``quarantine`` tables under ``output_dir`` and return the former.

    ``feedback_path`` is a JSON Lines file or a folder of them. Every run rereads all files, so an
    overwritten export contributes only its new content. Lines that are not a single JSON object
    are quarantined with their source file name.
    """
    events = schemas.require_schema(
        spark.read.parquet(events_path), schemas.VERSIONED_EVENTS
    )
    tag_catalog = schemas.require_schema(
        spark.read.parquet(tag_catalog_path), schemas.TAG_CATALOG
    )
    lines = documents.parse_lines(stage.read_plain_lines(spark, feedback_path))
    is_review = col("status") == documents.STATUS_LOADED
    parsed = lines.selectExpr(
        "file_name", "line_text", "status", *documents.review_columns()
    ).select(
        "file_name",
        when(~is_review, col("line_text")).alias("line_text"),
        "status",
        VERSION_COL,
        "star_rating",
        "tags",
    )
    with storage.cached(parsed):
        replace_table(
            parsed.filter(~is_review).select("file_name", "line_text", "status"),
            f"{output_dir}/quarantine",
        )
        results = visitors.build_known_visitor_results(events, experiment)
        recommendation = build_recommendation(
            results, parsed.filter(is_review), tag_catalog, experiment
        )
        return replace_table(recommendation, f"{output_dir}/recommendation")


def build_recommendation(
    results: DataFrame,
    reviews: DataFrame,
    tag_catalog: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Return one row of metrics per arm, with the ``recommended_version`` and its ``basis`` on every row.

    If conversion differs significantly, the arm with the higher rate is recommended. Otherwise an arm
    is recommended on 'feedback' if it has both the higher mean rating and the higher share of positive
    tag mentions, positive / (positive + negative). If neither applies, the basis is 'inconclusive'.
    """
    test_result = significance.run_conversion_test(results, experiment)
    feedback_summary = _summarise_feedback(
        reviews.filter(experiment.is_arm), tag_catalog
    )
    feedback_by_arm = feedback_summary.agg(
        map_from_entries(
            collect_list(struct(VERSION_COL, struct(*feedback_summary.columns[1:])))
        )
    )
    feedback_a, feedback_b = (col("opinions")[version] for version in experiment.arms)

    def select_winner(control_metric: Column, treatment_metric: Column) -> Column:
        return when(control_metric > treatment_metric, experiment.control).when(
            treatment_metric > control_metric, experiment.treatment
        )

    def compute_positive_share(feedback: Column) -> Column:
        return try_divide(
            feedback["positive_mentions"],
            feedback["positive_mentions"] + feedback["negative_mentions"],
        )

    rates = [try_divide(f"conversions_{arm}", f"visitors_{arm}") for arm in "ab"]
    conversion_winner = when(
        experiment.is_significant(col("p_value")), select_winner(*rates)
    )
    rating_winner = select_winner(
        feedback_a["average_star_rating"], feedback_b["average_star_rating"]
    )
    feedback_winner = when(
        rating_winner
        == select_winner(
            compute_positive_share(feedback_a), compute_positive_share(feedback_b)
        ),
        rating_winner,
    )
    basis = when(conversion_winner.isNotNull(), "conversion").when(
        feedback_winner.isNotNull(), "feedback"
    )
    arm_structs = [
        struct(
            lit(version),
            col(f"visitors_{arm}").alias("visitors"),
            rate,
            feedback.alias("opinion"),
        )
        for version, arm, rate, feedback in zip(
            experiment.arms, "ab", rates, (feedback_a, feedback_b)
        )
    ]
    arm_columns = inline(array(*arm_structs)).alias(
        VERSION_COL, "total_visitors", "conversion_rate", "opinion"
    )
    return (
        test_result.withColumn("opinions", feedback_by_arm.scalar())
        .select("*", arm_columns)
        .select(
            VERSION_COL,
            "total_visitors",
            "conversion_rate",
            "opinion.total_reviews",
            "opinion.average_star_rating",
            significance.round_p_value("p_value").alias("p_value"),
            "opinion.positive_mentions",
            "opinion.negative_mentions",
            "opinion.top_tag",
            coalesce(conversion_winner, feedback_winner).alias("recommended_version"),
            basis.otherwise("inconclusive").alias("basis"),
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def _summarise_feedback(reviews: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    mentions = reviews.select(
        VERSION_COL, explode(array_compact("tags")).alias("tag_name")
    )
    tag_counts = (
        mentions.groupBy(VERSION_COL, "tag_name")
        .count()
        .join(tag_catalog, "tag_name", "left")
    )
    tag_summary = tag_counts.groupBy(VERSION_COL).agg(
        *(
            sum_if(col("polarity") == polarity, "count").alias(f"{polarity}_mentions")
            for polarity in ("positive", "negative")
        ),
        F.min(struct(-col("count"), "tag_name"))["tag_name"].alias("top_tag"),
    )
    ratings = reviews.groupBy(VERSION_COL).agg(
        count("*").alias("total_reviews"),
        avg("star_rating").alias("average_star_rating"),
    )
    return ratings.join(tag_summary, VERSION_COL, "left")
