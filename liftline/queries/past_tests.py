"""Queries on past experiments, whose flattened events share one table and are identified by ``round_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.models import bayesian
from liftline.operators import diagnostics, significance, visitors
from liftline.queries.sql_parts import (
    ARM_COUNTS,
    ROUND_VISITORS,
    chi_squared_tail,
    two_by_two_test,
)
from liftline.sources.tables import read_table

_EACH_TEST = ["round_id"]

_CELLS = f"""{ROUND_VISITORS},
flagged AS (SELECT *, unnest([true, false]) AS flag FROM round_visitors),
cells AS (
    SELECT round_id, test_version, flag AS is_converted, count(*) FILTER (flagged.is_converted = flag) AS observed,
           count(*) * sum(observed) OVER (PARTITION BY round_id, flag)
               / sum(observed) OVER (PARTITION BY round_id) AS expected
    FROM flagged GROUP BY round_id, test_version, flag)"""

_BOTH_ARMS = f"""{ROUND_VISITORS},
arms AS (
    SELECT round_id, {ARM_COUNTS}, visitors_a + visitors_b AS n, conversions_a + conversions_b AS k
    FROM round_visitors GROUP BY round_id HAVING visitors_a > 0 AND visitors_b > 0)"""


def _load_round_counts(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> DataFrame:
    return visitors.count_by_round(
        read_table(spark, data_dir, "round_events"), experiment
    )


def contingency_table(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return observed and expected visitor counts by round, version and conversion status."""
    return significance.build_contingency_table(
        _load_round_counts(spark, data_dir, experiment), _EACH_TEST
    )


CONTINGENCY_TABLE_SQL = f"WITH {_CELLS} SELECT * FROM cells"


def chi_squared_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run a chi-squared test of independence between version and conversion for each round."""
    return significance.chi_squared_test(
        _load_round_counts(spark, data_dir, experiment), experiment, by=_EACH_TEST
    )


CHI_SQUARED_TEST_SQL = f"""WITH {_CELLS},
tests AS (
    SELECT round_id, versions, sum(observed)::BIGINT AS visitors, versions - 1 AS dof,
           CASE WHEN versions > 1 AND min(expected) > 0
                THEN sum(greatest(abs(observed - expected) - if(versions = 2, 0.5, 0), 0) ^ 2 / expected) END AS chi2
    FROM (SELECT *, (count(*) OVER (PARTITION BY round_id) // 2)::INT AS versions FROM cells)
    GROUP BY round_id, versions)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS is_significant
FROM (SELECT *, {chi_squared_tail("chi2", "dof")} AS p FROM tests)"""


def sample_ratio_check(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Check each round for sample ratio mismatch against its planned traffic allocation."""
    events = read_table(spark, data_dir, "round_events")
    plan = read_table(spark, data_dir, "round_plan")
    return diagnostics.check_sample_ratio(events, plan, experiment)


SAMPLE_RATIO_CHECK_SQL = f"""
WITH cells AS (
    SELECT round_id, test_version, count(DISTINCT user_pseudo_id) FILTER (event_name = 'page_view') AS observed,
           sum(observed) OVER test * planned_weight / sum(planned_weight) OVER test AS expected,
           count(*) OVER test - 1 AS dof
    FROM round_plan LEFT JOIN round_events USING (round_id, test_version) WHERE planned_weight > 0
    GROUP BY round_id, test_version, planned_weight WINDOW test AS (PARTITION BY round_id)),
tests AS (
    SELECT *, CASE WHEN dof > 0 AND expected > 0
                   THEN sum((observed - expected) ^ 2 / expected) OVER (PARTITION BY round_id) END AS chi2
    FROM cells)
SELECT * EXCLUDE (p, dof), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS is_mismatch
FROM (SELECT *, {chi_squared_tail("chi2", "dof")} AS p FROM tests)"""


def pairwise_version_tests(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test every pair of versions in each round, with Holm correction for multiple comparisons."""
    return significance.pairwise_tests(
        _load_round_counts(spark, data_dir, experiment), _EACH_TEST, experiment
    )


PAIRWISE_VERSION_TESTS_SQL = f"""WITH {ROUND_VISITORS},
counts AS (
    SELECT round_id, test_version, count(*) AS n, count(*) FILTER (is_converted) AS k FROM round_visitors GROUP BY ALL),
pairs AS (
    SELECT round_id, x.test_version AS version_x, y.test_version AS version_y,
           x.n AS nx, x.k AS kx, y.n AS ny, y.k AS ky
    FROM counts x JOIN counts y USING (round_id) WHERE x.test_version < y.test_version),
scaled AS (
    SELECT *, p * count(p) OVER (PARTITION BY round_id ORDER BY p DESC) AS step
    FROM ({two_by_two_test("pairs", "nx kx ny ky")})),
adjusted AS (
    SELECT *, CASE WHEN p IS NOT NULL THEN least(max(step) OVER (PARTITION BY round_id ORDER BY p), 1) END AS holm
    FROM scaled)
SELECT round_id, version_x, version_y, ky / ny - kx / nx AS difference, chi2, round(p, 6) AS p_value,
       round(holm, 6) AS p_adjusted, coalesce(holm < 0.05, false) AS is_significant
FROM adjusted"""


def rounds_pooled_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare the two arms across all past rounds with a Cochran-Mantel-Haenszel test stratified by round."""
    return significance.pooled_test(
        _load_round_counts(spark, data_dir, experiment), _EACH_TEST, experiment
    )


ROUNDS_POOLED_TEST_SQL = f"""WITH {_BOTH_ARMS},
pooled AS (
    SELECT count(*)::INT AS rounds_used, coalesce(sum(n), 0)::BIGINT AS visitors,
           sum(conversions_b) / nullif(sum(visitors_b - conversions_b), 0)
               / nullif(sum(conversions_a) / nullif(sum(visitors_a - conversions_a), 0), 0) AS crude_odds_ratio,
           sum(conversions_b * (visitors_a - conversions_a) / n)
               / nullif(sum(conversions_a * (visitors_b - conversions_b) / n), 0) AS pooled_odds_ratio,
           greatest(abs(sum(conversions_a - visitors_a * k / n)) - 0.5, 0) ^ 2
               / nullif(sum(visitors_a / n * visitors_b / n * k * (n - k) / (n - 1)), 0) AS chi2
    FROM arms)
SELECT *, round({chi_squared_tail("chi2")}, 6) AS p_value FROM pooled"""


def permutation_conversion_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare each round's two arms with an exact permutation test, which is valid even with few conversions."""
    return significance.permutation_test(
        _load_round_counts(spark, data_dir, experiment), _EACH_TEST, experiment
    )


PERMUTATION_CONVERSION_TEST_SQL = f"""WITH {_BOTH_ARMS},
outcomes AS (SELECT *, unnest(generate_series(greatest(0, k - visitors_a), least(k, visitors_b))) AS j FROM arms)
SELECT round_id, visitors_a, conversions_a, visitors_b, conversions_b,
       conversions_b / visitors_b - conversions_a / visitors_a AS difference,
       least(1, sum(exp(
           lgamma(k + 1) + lgamma(n - k + 1) + lgamma(visitors_a + 1) + lgamma(visitors_b + 1) - lgamma(n + 1)
           - lgamma(j + 1) - lgamma(k - j + 1) - lgamma(visitors_b - j + 1) - lgamma(visitors_a - k + j + 1)
       )) FILTER (abs(j * n - k * visitors_b) >= abs(conversions_b * n - k * visitors_b))) AS p_value
FROM outcomes GROUP BY ALL"""


def probability_best_version(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate each version's probability of being the best in its round and the expected loss of choosing it."""
    return bayesian.probability_best(
        _load_round_counts(spark, data_dir, experiment), _EACH_TEST
    )
