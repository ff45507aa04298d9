"""Queries that analyse review ratings, tags and comment text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.operators import documents, feedback, tags
from liftline.queries.sql_parts import (
    IS_ARM,
    REVIEWS,
    WHITE_SPACE,
    chi_squared_tail,
    two_by_two_test,
    to_naive_utc,
)
from liftline.sources.csv_exports import export_csv
from liftline.sources.tables import read_table, replace_table

_PER_ARM = """count(*) FILTER (test_version = 'Version A') AS reviews_a,
    count(*) FILTER (test_version = 'Version B') AS reviews_b,
    (SELECT count(*) FROM docs WHERE test_version = 'Version A') AS all_a,
    (SELECT count(*) FROM docs WHERE test_version = 'Version B') AS all_b"""


def _read_exported_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_reviews(read_table(spark, data_dir, "feedback_lines"))


def feedback_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean star rating, mean time to convert and review count per version."""
    return feedback.summarise_ratings(_read_exported_reviews(spark, data_dir))


FEEDBACK_RATINGS_SQL = f"""WITH {REVIEWS}
SELECT test_version, avg(star_rating) AS average_star_rating, avg(time_to_convert_seconds) AS average_conversion_time,
       count(*) AS total_reviews
FROM reviews GROUP BY ALL"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank feedback tags per version."""
    return tags.count_tags(_read_exported_reviews(spark, data_dir)).orderBy(
        VERSION_COL, "tag_rank"
    )


TAG_COUNTS_SQL = f"""WITH {REVIEWS}
SELECT test_version, feedback_tag, count(*) AS tag_count,
       row_number() OVER (PARTITION BY test_version ORDER BY tag_count DESC, feedback_tag NULLS LAST)::INT AS tag_rank
FROM (SELECT test_version, unnest(tags) AS feedback_tag FROM reviews) GROUP BY test_version, feedback_tag"""


def feedback_dashboard_feed(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the dashboard feed, with reviews exploded to one row per tag, as a table and a CSV export."""
    output = tables_dir or storage.generate_folder_path(spark, "feedback_feed")
    feed = replace_table(
        tags.build_dashboard_feed(_read_exported_reviews(spark, data_dir)),
        f"{output}/feedback_feed",
    )
    export_csv(feed, f"{output}/feedback_feed_csv")
    return feed


FEEDBACK_DASHBOARD_FEED_SQL = f"""WITH {REVIEWS}
SELECT line_id, unnest(range(len(tags)))::INT AS tag_position, user_pseudo_id, test_version, comment_text, star_rating,
       time_to_convert_seconds, trim(unnest(tags), {WHITE_SPACE}) AS feedback_tag
FROM reviews"""


def feedback_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the schemaless documents, with first and last seen times."""
    return documents.profile_schema(read_table(spark, data_dir, "feedback_lines"))


FEEDBACK_SCHEMA_PROFILE_SQL = f"""WITH {REVIEWS}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS document_count, count(*) / (SELECT count(*) FROM documents) AS document_share,
       {to_naive_utc("min(exported_at)")} AS first_seen, {to_naive_utc("max(exported_at)")} AS last_seen
FROM documents, LATERAL json_each(doc) field GROUP BY 1, 2"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating distribution per version, with median and p90 time to convert per rating."""
    return feedback.compute_rating_distribution(
        read_table(spark, data_dir, "comment_docs")
    )


RATING_DISTRIBUTION_SQL = """
SELECT test_version, star_rating, count(*) AS reviews,
       reviews / sum(reviews) OVER (PARTITION BY test_version) AS review_share,
       quantile_cont(time_to_convert_seconds, 0.5) FILTER (isfinite(time_to_convert_seconds)) AS median_seconds,
       quantile_cont(time_to_convert_seconds, 0.9) FILTER (isfinite(time_to_convert_seconds)) AS p90_seconds
FROM comment_docs GROUP BY test_version, star_rating"""


def rating_significance(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare star ratings and times to convert between the two arms using Mann-Whitney U tests."""
    return feedback.run_mann_whitney_tests(
        read_table(spark, data_dir, "comment_docs"), experiment
    )


RATING_SIGNIFICANCE_SQL = f"""
WITH samples AS (
    SELECT 'star_rating' AS metric, test_version, star_rating::DOUBLE AS value
    FROM comment_docs WHERE {IS_ARM} AND star_rating BETWEEN 1 AND 5
    UNION ALL
    SELECT 'time_to_convert_seconds', test_version, time_to_convert_seconds
    FROM comment_docs WHERE {IS_ARM} AND isfinite(time_to_convert_seconds) AND time_to_convert_seconds >= 0),
ranked AS (
    SELECT metric, value, test_version = 'Version B' AS in_b, count(*) OVER (PARTITION BY metric, value) AS tied,
           rank() OVER (PARTITION BY metric ORDER BY value) + (tied - 1) / 2 AS midrank
    FROM samples),
sums AS (
    SELECT metric, count(*) FILTER (NOT in_b) AS n_a, count(*) FILTER (in_b) AS n_b,
           avg(value) FILTER (NOT in_b) AS mean_a, avg(value) FILTER (in_b) AS mean_b,
           coalesce(sum(midrank) FILTER (in_b), 0) - n_b * (n_b + 1) / 2 AS u_statistic,
           (u_statistic - n_a * n_b / 2) / nullif(sqrt(n_a * n_b / (n_a + n_b) * var_samp(midrank)), 0) AS z
    FROM (VALUES ('star_rating'), ('time_to_convert_seconds')) metrics(metric) LEFT JOIN ranked USING (metric)
    GROUP BY metric)
SELECT *, round({chi_squared_tail("(z * z)")}, 6) AS p_value FROM sums"""


def tag_version_association(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare each tag's frequency between the two arms using a chi-squared test."""
    return tags.run_tag_association_tests(
        read_table(spark, data_dir, "comment_docs"), experiment
    )


TAG_VERSION_ASSOCIATION_SQL = f"""
WITH docs AS (FROM comment_docs WHERE {IS_ARM}),
counts AS (
    SELECT feedback_tag, {_PER_ARM}
    FROM (SELECT test_version, unnest(list_distinct(tags)) AS feedback_tag FROM docs) GROUP BY feedback_tag)
SELECT feedback_tag, reviews_a, reviews_b, reviews_a / nullif(all_a, 0) AS share_a,
       reviews_b / nullif(all_b, 0) AS share_b, chi2, round(p, 6) AS p_value
FROM ({two_by_two_test("counts", "all_a reviews_a all_b reviews_b")})"""


def tag_polarity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag mentions by polarity and compute the net polarity per version."""
    reviews = read_table(spark, data_dir, "comment_docs")
    tag_catalog = read_table(spark, data_dir, "tag_catalog")
    return tags.count_tags_by_polarity(reviews, tag_catalog)


TAG_POLARITY_BALANCE_SQL = f"""
WITH mentions AS (
    SELECT doc_id, if(polarity IN ('positive', 'negative', 'neutral'), polarity, 'unknown') AS kind
    FROM (SELECT DISTINCT doc_id, lower(trim(unnest(tags), {WHITE_SPACE})) AS tag_name FROM comment_docs)
    LEFT JOIN tag_catalog USING (tag_name) WHERE tag_name != '')
SELECT test_version, count(DISTINCT doc_id) AS reviews,
       count(*) FILTER (kind = 'positive') AS positive_mentions,
       count(*) FILTER (kind = 'negative') AS negative_mentions,
       count(*) FILTER (kind = 'neutral') AS neutral_mentions,
       count(*) FILTER (kind = 'unknown') AS unknown_mentions,
       (positive_mentions - negative_mentions) / nullif(positive_mentions + negative_mentions, 0) AS net_polarity
FROM comment_docs LEFT JOIN mentions USING (doc_id) WHERE test_version IS NOT NULL GROUP BY test_version"""


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find sets of tags that frequently co-occur in each arm's reviews."""
    return tags.find_frequent_tag_sets(
        read_table(spark, data_dir, "comment_docs"), experiment
    )


FREQUENT_TAG_SETS_SQL = f"""
WITH RECURSIVE docs AS (SELECT *, count(*) OVER (PARTITION BY test_version) AS size FROM comment_docs WHERE {IS_ARM}),
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY test_version, tag) / size AS tag_support
    FROM (SELECT doc_id, test_version, size, unnest(list_distinct(tags)) AS tag FROM docs)),
subsets AS (
    SELECT doc_id, test_version, size, [tag] AS tag_set, tag_support AS by_chance FROM mentions
    UNION ALL
    SELECT doc_id, s.test_version, s.size, list_append(tag_set, tag), by_chance * tag_support
    FROM subsets s JOIN mentions USING (doc_id) WHERE tag > tag_set[-1])
SELECT test_version, tag_set, count(*) AS reviews, reviews / size AS support, support / max(by_chance) AS lift
FROM subsets GROUP BY test_version, tag_set, size HAVING reviews >= 3 AND reviews * 500 >= size"""


def comment_terms_by_version(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find distinctive comment terms by comparing document frequencies between the two arms."""
    return tags.find_distinctive_terms(
        read_table(spark, data_dir, "comment_docs"), experiment
    )


COMMENT_TERMS_BY_VERSION_SQL = rf"""
WITH docs AS (FROM comment_docs WHERE {IS_ARM} AND comment_text IS NOT NULL),
uses AS (
    SELECT DISTINCT doc_id, test_version, star_rating,
           lower(unnest(regexp_extract_all(comment_text, '\p{{L}}+'))) AS term
    FROM docs),
counts AS (
    SELECT term, {_PER_ARM}, avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS average_star_rating
    FROM uses GROUP BY term HAVING count(*) >= 5)
SELECT term, reviews_a, reviews_b, (reviews_b + 1) / (all_b + 2) / ((reviews_a + 1) / (all_a + 2)) AS ratio_b_to_a,
       average_star_rating
FROM counts"""
