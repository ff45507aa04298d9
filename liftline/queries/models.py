"""Queries that fit a model to the events or the comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.models import (
    bootstrap,
    clustering,
    comments,
    conversion,
    covariates,
    identity,
    page_chain,
    rating_gap,
    shrinkage,
    themes,
)
from liftline.queries.sql_parts import EVENTS, two_by_two_test
from liftline.sources.tables import read_table

_PERSONS = f"""{EVENTS},
links AS (SELECT DISTINCT user_pseudo_id, user_id FROM web_events WHERE user_pseudo_id IS NOT NULL AND user_id != ''),
reached AS (
    SELECT user_pseudo_id, user_pseudo_id AS origin FROM web_events WHERE user_pseudo_id IS NOT NULL
    UNION
    SELECT b.user_pseudo_id, origin FROM reached JOIN links a USING (user_pseudo_id) JOIN links b USING (user_id)
    WHERE origin < b.user_pseudo_id),
members AS (SELECT user_pseudo_id, min(origin) AS person_id FROM reached GROUP BY ALL),
persons AS (
    SELECT person_id, count(DISTINCT user_pseudo_id) AS browsers,
           count(DISTINCT test_version) FILTER (event_name = 'page_view')::INT AS versions_seen,
           bool_or(event_name = 'purchase_click' AND test_version IS NOT NULL) AS person_converted,
           CASE WHEN versions_seen = 1 THEN min(test_version) FILTER (event_name = 'page_view') END AS only_version
    FROM members JOIN flat USING (user_pseudo_id) GROUP BY person_id)"""


def bootstrap_revenue_interval(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for purchase-click value per subject by resampling subjects."""
    return bootstrap.bootstrap_revenue_intervals(
        read_table(spark, data_dir, "web_events"), experiment, seed=seed
    )


def identity_stitching(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Resolve browser IDs to persons through shared logins to detect exposure to multiple versions."""
    return identity.stitch_identities(
        read_table(spark, data_dir, "web_events"), experiment
    )


IDENTITY_STITCHING_SQL = f"""WITH RECURSIVE {_PERSONS}
SELECT * EXCLUDE (only_version) FROM members JOIN persons USING (person_id)"""


def person_conversion_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run the conversion test on persons instead of browsers, excluding those exposed to both arms."""
    return identity.run_person_conversion_test(
        read_table(spark, data_dir, "web_events"), experiment
    )


PERSON_CONVERSION_TEST_SQL = f"""WITH RECURSIVE {_PERSONS},
arms AS (
    SELECT count(*) FILTER (only_version = 'Version A') AS persons_a,
           count(*) FILTER (only_version = 'Version A' AND person_converted) AS conversions_a,
           count(*) FILTER (only_version = 'Version B') AS persons_b,
           count(*) FILTER (only_version = 'Version B' AND person_converted) AS conversions_b,
           count(*) FILTER (versions_seen > 1) AS mixed_persons
    FROM persons)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS is_significant
FROM ({two_by_two_test("arms", "persons_a conversions_a persons_b conversions_b")})"""


def page_conversion_chain(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute the probability of eventually reaching a purchase click from each page, per arm."""
    return page_chain.compute_conversion_probabilities(
        read_table(spark, data_dir, "web_events"), experiment
    )


def covariate_adjusted_effect(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate the treatment effect on conversion, adjusted for device, traffic medium and prior activity."""
    return covariates.estimate_adjusted_effect(
        read_table(spark, data_dir, "web_events"), experiment
    )


def page_rate_shrinkage(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate page click rates, shrinking those of low-traffic pages toward their arm's mean."""
    return shrinkage.estimate_shrunk_page_rates(
        read_table(spark, data_dir, "web_events"), experiment
    )


def conversion_propensity(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Predict each subject's conversion probability from features available at their first view."""
    return conversion.conversion_propensity(
        read_table(spark, data_dir, "web_events"), experiment
    )


def version_uplift_model(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Fit an uplift model to estimate which subjects are more likely to convert under each arm."""
    return conversion.version_uplift(
        read_table(spark, data_dir, "web_events"), experiment
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by browsing activity."""
    return clustering.cluster_visitors(read_table(spark, data_dir, "web_events"))


def comment_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating from the text of every comment, including unrated ones."""
    return comments.predict_ratings(read_table(spark, data_dir, "comment_docs"))


def comment_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three catalog tags for every comment, including untagged ones."""
    docs = read_table(spark, data_dir, "comment_docs")
    catalog = read_table(spark, data_dir, "tag_catalog")
    return comments.suggest_tags(docs, catalog)


def rating_gap_drivers(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Decompose the star rating gap between the arms into a contribution per catalog tag and a residual."""
    docs = read_table(spark, data_dir, "comment_docs")
    catalog = read_table(spark, data_dir, "tag_catalog")
    return rating_gap.decompose_rating_gap(docs, catalog, experiment)


def comment_themes(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Extract themes from free-text comments, with each theme's weight per arm and tag coverage."""
    return themes.extract_comment_themes(
        read_table(spark, data_dir, "comment_docs"), experiment
    )
