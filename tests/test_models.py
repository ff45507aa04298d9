"""Tests that validate fitted models against brute-force results or holdout outcomes."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from liftline.functions.numbers import MICROS_PER_DAY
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
from liftline.models.absorption import compute_absorption_probabilities
from liftline.models.cells import DistributedTable
from liftline.operators.components import connected_components
from liftline.queries.models import IDENTITY_STITCHING_SQL
from liftline.queries.sql_parts import EVENTS, IS_ARM, SUBJECTS, param
from liftline.sources.tables import read_table
from tests.builders import (
    CLICK,
    VIEW,
    A,
    B,
    make_event,
    make_dataframe,
    make_dirty_events,
    make_dirty_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def unruly(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"),
        web_events=make_dirty_events(random.Random(5), 1500),
    )


@pytest.fixture
def events(spark, unruly):
    return read_table(spark, unruly, "web_events")


def test_adjusted_effect_maximises_subject_level_likelihood(events, unruly):
    sql = f"""WITH {SUBJECTS}
        SELECT 1, arm = 'Version B', count(*) FILTER (device.category = 'mobile') > 0,
               count(*) FILTER (traffic_source.medium = 'email') > 0,
               count(*) FILTER (traffic_source.medium = 'cpc') > 0,
               ln(1 + count(*) FILTER (event_name = 'page_view' AND event_date < '20250310')),
               count(test_version) FILTER (event_name = 'purchase_click') > 0
        FROM subjects JOIN flat USING (user_pseudo_id) GROUP BY user_pseudo_id, arm"""
    subjects = np.array(collect_rows(run_sql(sql, unruly)), float)
    design = subjects[:, :-1]
    converted = subjects[:, -1]
    terms, coefficients, std_errors = zip(
        *collect_rows(covariates.estimate_adjusted_effect(events))
    )
    assert terms == ("intercept", "version_b", "mobile", "email", "cpc", "prior_views")
    fitted_rates = 1 / (1 + np.exp(-design @ coefficients))
    assert (converted - fitted_rates) @ design == pytest.approx(np.zeros(6), abs=1e-9)
    assert std_errors == pytest.approx(
        np.sqrt(
            np.diag(
                np.linalg.inv(design.T * (fitted_rates * (1 - fitted_rates)) @ design)
            )
        )
    )


@pytest.mark.parametrize(
    "cells",
    [
        [(1, 0, 9, 0), (1, 1, 9, 0)],
        [(1, 0, 9, 0), (1, 1, 9, 9)],
        [(1, 0, 10**9, 10**8), (1, 1, 1, 0)],
        [(1, 0, 5, 0), (1, 1, 5, 2), (1, 2, 5, 5)],
        [(1, 1, 9, 3), (1, 1, 7, 4)],
    ],
    ids=[
        "nobody converts",
        "separated",
        "one rare cell",
        "separated but for a tie",
        "constant covariate",
    ],
)
def test_logistic_fit_returns_none_without_unique_mle(spark, cells):
    assert (
        covariates.fit_logistic(
            DistributedTable(spark.createDataFrame(cells).coalesce(1)), 2
        )
        is None
    )


def test_logistic_fit_handles_highly_imbalanced_cells(spark):
    cells = DistributedTable(
        spark.createDataFrame([(1, 0, 10**10, 10**8), (1, 1, 3, 2)])
    )
    (intercept, _), (effect, std_error) = covariates.fit_logistic(cells, 2)
    assert (intercept, effect, std_error) == pytest.approx(
        (math.log(1 / 99), math.log(2 * 99), math.sqrt(1.5))
    )


def beta_binomial_likelihood(page_counts, a: float, b: float) -> float:
    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(
        count * (log_beta(k + a, n - k + b) - log_beta(a, b))
        for (n, k), count in page_counts.items()
    )


@pytest.mark.parametrize(
    "true_strength, bound", [(0.05, 1), (30, None), (None, 10_000)]
)
def test_fitted_prior_maximises_likelihood_within_bounds(spark, true_strength, bound):
    rng = np.random.default_rng(0)
    viewers = 10 * rng.geometric(0.2, 300)
    rates = (
        rng.beta(0.1 * true_strength, 0.9 * true_strength, 300)
        if true_strength
        else None
    )
    page_counts = Counter(
        zip(
            viewers.tolist(),
            (rng.binomial(viewers, rates) if true_strength else viewers // 10).tolist(),
        )
    )
    cells = [(0, *cell, count) for cell, count in page_counts.items()] + [
        (1, 10, 1, 5),
        (1, 10, 7, 5),
    ]
    (a, b), _ = shrinkage.fit_priors(
        DistributedTable(spark.createDataFrame(cells).coalesce(2))
    )
    assert a + b == pytest.approx(bound) if bound else 15 < a + b < 60
    strengths = [
        *np.geomspace(1, 10_000, 30),
        *np.clip((a + b) * np.array([0.999, 1, 1.001]), 1, 10_000),
    ]
    means = [
        *np.linspace(0.02, 0.3, 15),
        *(a / (a + b) * np.array([0.9999, 1, 1.0001])),
    ]
    best_grid_likelihood = max(
        beta_binomial_likelihood(page_counts, s * m, s * (1 - m))
        for s in strengths
        for m in means
    )
    assert beta_binomial_likelihood(page_counts, a, b) >= best_grid_likelihood - 1e-7


def test_page_rates_use_exact_counts_and_one_shrinkage_prior_per_arm(events, unruly):
    sql = f"""WITH {EVENTS}
        SELECT test_version, page, count(*) AS viewers, count(clicked) AS clickers
        FROM (SELECT DISTINCT test_version, page, user_pseudo_id FROM views WHERE {IS_ARM} AND page IS NOT NULL)
        LEFT JOIN (SELECT DISTINCT test_version, page, user_pseudo_id, 1 AS clicked FROM clicks)
            USING (test_version, page, user_pseudo_id)
        GROUP BY ALL"""
    shrunk_df = shrinkage.estimate_shrunk_page_rates(events)
    assert_matches_sql(shrunk_df.drop("shrunk_rate"), sql, unruly)
    for _, arm in shrunk_df.toPandas().groupby("test_version"):
        design = np.column_stack([1 - arm.shrunk_rate, -arm.shrunk_rate])
        (a, b), (residual,), *_ = np.linalg.lstsq(
            design, arm.shrunk_rate * arm.viewers - arm.clickers
        )
        page_counts = Counter(zip(arm.viewers, arm.clickers))
        assert residual < 1e-12
        assert beta_binomial_likelihood(page_counts, a, b) > max(
            beta_binomial_likelihood(page_counts, a + d, b - d)
            for d in (a / 99, -a / 99)
        )


def test_shrunk_rates_stay_at_zero_or_one_when_no_or_all_viewers_click(spark):
    page_params = {"page_location": "/p?ref=1"}
    rows = [
        make_event("u1", VIEW, A, params=page_params),
        make_event("u2", VIEW, B, params=page_params),
        make_event("u2", CLICK, B, params=page_params),
    ]
    assert_rows(
        shrinkage.estimate_shrunk_page_rates(make_dataframe(spark, "web_events", rows)),
        [(A, "/p", 1, 0, 0.0), (B, "/p", 1, 1, 1.0)],
    )


def test_page_conversion_probabilities_satisfy_markov_chain_equations(events, unruly):
    sql = f"""WITH {EVENTS}
        SELECT DISTINCT user_pseudo_id, ga_session_id, test_version, event_name, event_timestamp, page_location
        FROM (FROM views UNION ALL FROM clicks) WHERE {IS_ARM} AND ga_session_id IS NOT NULL"""
    session_events = defaultdict(list)
    transitions = defaultdict(list)
    for row in collect_rows(run_sql(sql, unruly)):
        session_events[row[:3]].append(row[3:])
    for (_, _, version), rows in session_events.items():
        first_click_ts = min(
            (ts for name, ts, _ in rows if name == CLICK), default=math.inf
        )
        page_views = {
            (ts, re.split("[?#]", url)[0])
            for name, ts, url in rows
            if name == VIEW and url and ts <= first_click_ts
        }
        path = [(version, page) for _, page in sorted(page_views)]
        for state, next_state in zip(
            path, [*path[1:], "exit" if first_click_ts == math.inf else "purchase"]
        ):
            transitions[state].append(next_state)
    actual = collect_rows(page_chain.compute_conversion_probabilities(events))
    probabilities = {row[:2]: row[3] for row in actual} | {"exit": 0.0, "purchase": 1.0}
    assert_rows(
        actual,
        [
            (
                *state,
                len(next_states),
                sum(map(probabilities.get, next_states)) / len(next_states),
            )
            for state, next_states in transitions.items()
        ],
    )


def test_absorption_probabilities_handle_long_paths_and_near_closed_cycles(spark):
    path_edges = [(f"c{n}", f"c{n + 1}", False, 1) for n in range(300)] + [
        ("c300", "x", False, 1)
    ]
    cycle_edges = [
        ("x", "y", False, 10**6),
        ("y", "x", False, 10**6),
        ("x", None, True, 1),
        ("x", None, False, 3),
        ("y", "y", False, 9),
    ]
    clique_edges = [(a, b, False, 10**4) for a in "pqr" for b in "pqr"] + [
        ("p", "c0", False, 1),
        ("p", None, True, 1),
    ]
    transitions_df = spark.createDataFrame(
        [
            *path_edges,
            *cycle_edges,
            *clique_edges,
            ("dead end", None, False, 1),
        ],
        "state string, next_state string, is_success boolean, weight long",
    )
    expected = {
        **{f"c{n}": 0.25 for n in range(301)},
        "x": 0.25,
        "y": 0.25,
        **dict.fromkeys("pqr", 0.625),
        "dead end": 0.0,
    }
    assert_rows(
        compute_absorption_probabilities(transitions_df),
        expected.items(),
        tolerance=1e-7,
    )


def test_identity_stitching_matches_reference_sql(events, unruly):
    assert_matches_sql(
        identity.stitch_identities(events), IDENTITY_STITCHING_SQL, unruly
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(5000)] + [
        ("s", f"s{n}") for n in range(5000)
    ]
    edges += [("p", "p1")] * 2 + [("q", "q"), ("r", None)]
    labels = collect_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    assert all(node[0] == component[0] for node, component in labels)
    assert Counter(component for _, component in labels) == {
        "c0": 5001,
        "s": 5001,
        "p": 2,
    }


def test_segments_are_a_fixed_point_of_k_means(events, unruly):
    segments_df = clustering.cluster_visitors(events)
    sql = """SELECT user_pseudo_id, count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'scroll') AS scrolls,
        count(*) FILTER (event_name = 'gallery_open') AS gallery_opens,
        count(DISTINCT event_date) AS active_days FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment_no"), sql, unruly)
    labelled_points = np.array([row[1:] for row in collect_rows(segments_df)])
    points = np.log1p(labelled_points[:, :4])
    labels = labelled_points[:, 4]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_feature_vector_gets_a_segment_when_fewer_than_k(spark):
    rows = [
        make_event("a", VIEW),
        make_event("b", VIEW),
        make_event("c", "other"),
        make_event(None, VIEW),
    ]
    segments_df = clustering.cluster_visitors(
        make_dataframe(spark, "web_events", rows)
    ).select("user_pseudo_id", "segment_no")
    assert_rows(segments_df, [("a", 1), ("b", 1), ("c", 0)])


@pytest.mark.parametrize("buyers_per_block", [bootstrap.BUYERS_PER_BLOCK, 12])
def test_bootstrap_agrees_with_resampling_all_subjects(
    events, unruly, buyers_per_block
):
    value_exprs = ", ".join(
        param("value", field) for field in ("double_value", "float_value", "int_value")
    )
    sql = f"""WITH {SUBJECTS}
        SELECT arm, coalesce(sum(list_filter([{value_exprs}], lambda x: isfinite(x))[1]), 0) AS revenue
        FROM subjects LEFT JOIN clicks USING (user_pseudo_id) GROUP BY user_pseudo_id, arm"""
    revenue = {
        arm: group.revenue.to_numpy()
        for arm, group in run_sql(sql, unruly).to_pandas().groupby("arm")
    }
    rng = np.random.default_rng(0)
    expected = {arm: (len(values), values.mean()) for arm, values in revenue.items()}
    resampled_means = {
        arm: rng.choice(values, (20_000, len(values))).mean(axis=1)
        for arm, values in revenue.items()
    }
    expected["difference"] = (
        expected[A][0] + expected[B][0],
        expected[B][1] - expected[A][1],
    )
    resampled_means["difference"] = resampled_means[B] - resampled_means[A]
    actual = collect_rows(
        bootstrap.bootstrap_revenue_intervals(events, buyers_per_block=buyers_per_block)
    )
    assert_rows(
        [row[:3] for row in actual],
        [(name, size, float(mean)) for name, (size, mean) in expected.items()],
    )
    for name, _, _, ci_lower, ci_upper in actual:
        assert 0.01 < np.mean(resampled_means[name] < ci_lower) < 0.05
        assert 0.01 < np.mean(resampled_means[name] > ci_upper) < 0.05
    assert_rows(
        bootstrap.bootstrap_revenue_intervals(
            events.repartition(5), buyers_per_block=buyers_per_block
        ),
        actual,
    )


def test_bootstrap_omits_measures_that_require_a_missing_arm(spark):
    assert_rows(
        bootstrap.bootstrap_revenue_intervals(
            make_dataframe(spark, "web_events", [make_event("u", VIEW, A)])
        ),
        [(A, 1, 0.0, 0.0, 0.0)],
    )


def held_out(key: str) -> bool:
    return hashlib.md5(key.encode()).hexdigest()[0] in "0123"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_propensity_outperforms_traffic_medium_baseline_on_holdout(spark, data_root):
    data_dir = data_root / "sf0.1"
    sql = f"""WITH {EVENTS} SELECT user_pseudo_id,
        coalesce(first(traffic_source.medium ORDER BY event_timestamp), '') AS medium FROM views GROUP BY ALL"""
    scored = conversion.conversion_propensity(
        read_table(spark, data_dir, "web_events")
    ).toPandas()
    scored = scored.merge(run_sql(sql, data_dir).to_pandas())
    training = scored[~scored.is_holdout]
    test = scored[scored.is_holdout]
    baseline_scores = test.medium.map(training.groupby("medium").is_converted.mean())
    assert (scored.is_holdout == scored.user_pseudo_id.map(held_out)).all()
    assert area_under_curve(test.is_converted, test.score) > area_under_curve(
        test.is_converted, baseline_scores
    )
    assert test.score.mean() == pytest.approx(test.is_converted.mean(), rel=0.15)


def test_uplift_identifies_subjects_with_larger_treatment_effect(spark, data_root):
    scored = conversion.version_uplift(
        read_table(spark, data_root / "sf0.1", "web_events")
    ).toPandas()
    training = scored[~scored.is_holdout]
    test = scored[scored.is_holdout]
    for version, column in ((A, "rate_a"), (B, "rate_b")):
        arm = training[training.test_version == version]
        assert arm[column].mean() == pytest.approx(arm.is_converted.mean(), rel=0.02)
    rates = test.groupby(
        [test.uplift > test.uplift.mean(), "test_version"]
    ).is_converted.mean()
    assert (rates[True, B] - rates[True, A]) - (
        rates[False, B] - rates[False, A]
    ) > 0.03


@pytest.mark.parametrize(
    "model", [conversion.conversion_propensity, conversion.version_uplift]
)
def test_future_events_and_holdout_outcomes_do_not_leak_into_predictions(spark, model):
    rows = make_dirty_events(random.Random(6), 800)
    baseline_df = model(make_dataframe(spark, "web_events", rows)).drop("is_converted")
    users = [user for user, *_ in collect_rows(baseline_df)]
    rows += [
        make_event(user, "scroll", A, 40 * MICROS_PER_DAY, device={"category": "tv"})
        for user in users[::2]
    ]
    rows += [
        make_event(user, CLICK, A, -9 * MICROS_PER_DAY)
        for user in users
        if held_out(user)
    ]
    assert_rows(
        model(make_dataframe(spark, "web_events", rows)).drop("is_converted"),
        collect_rows(baseline_df),
        tolerance=1e-6,
    )


def test_propensity_is_a_valid_probability_without_conversions(spark):
    scored_df = conversion.conversion_propensity(
        make_dataframe(
            spark, "web_events", [make_event(f"u{n}", VIEW, A) for n in range(9)]
        )
    )
    assert all(0 < row.score < 0.5 for row in scored_df.collect())


def test_predicted_ratings_outperform_mean_baseline_on_holdout(spark, data_root):
    predictions = comments.predict_ratings(
        read_table(spark, data_root / "sf0.01", "comment_docs")
    ).toPandas()
    rated = predictions[predictions.star_rating.between(1, 5)]
    training = rated[~rated.is_holdout]
    test = rated[rated.is_holdout]
    assert predictions.predicted_stars.between(1, 5).all()
    error = np.linalg.norm(test.star_rating - test.predicted_stars)
    assert error < 0.75 * np.linalg.norm(test.star_rating - training.star_rating.mean())


def test_top_suggested_tag_meets_precision_threshold_on_holdout(spark, data_root):
    docs_df, catalog_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("comment_docs", "tag_catalog")
    )
    tag_names = {row.tag_name for row in catalog_df.collect()}
    suggestions = (
        comments.suggest_tags(docs_df, catalog_df).join(docs_df, "doc_id").collect()
    )
    assert (
        len({(row.doc_id, row.suggested_tag) for row in suggestions})
        == 3 * docs_df.where("comment_text IS NOT NULL").count()
    )
    top_suggestions = [
        row
        for row in suggestions
        if row.is_holdout
        and row.suggestion_rank == 1
        and tag_names.intersection(row.tags or ())
    ]
    assert np.mean([row.suggested_tag in row.tags for row in top_suggestions]) > 0.6


def test_comment_models_use_only_text_and_ignore_holdout_labels(spark):
    tables = make_dirty_tables(7)
    docs = tables["comment_docs"]
    catalog_df = make_dataframe(spark, "tag_catalog", tables["tag_catalog"])
    texts = {
        doc["doc_id"]: doc["comment_text"]
        for doc in docs
        if doc["comment_text"] is not None
    }
    relabelled_docs = [
        {**doc, "star_rating": 1, "tags": ["slow"]} if held_out(doc["doc_id"]) else doc
        for doc in docs
    ]
    for model in (
        lambda df: comments.predict_ratings(df),
        lambda df: comments.suggest_tags(df, catalog_df),
    ):
        baseline, actual = (
            collect_rows(
                model(make_dataframe(spark, "comment_docs", rows)).drop(
                    "test_version", "star_rating", "is_holdout"
                )
            )
            for rows in (docs, relabelled_docs)
        )
        assert_rows(actual, baseline)
        predictions_by_text = {
            (texts[doc_id], *prediction) for doc_id, *prediction in baseline
        }
        assert len(predictions_by_text) * len(texts) == len(set(texts.values())) * len(
            baseline
        )


@pytest.mark.parametrize(
    "rating, tags, stars, ranking", [(None, None, 3.0, "ab"), (5, ["b"], 5.0, "ba")]
)
def test_comment_models_handle_little_or_no_training_data(
    spark, rating, tags, stars, ranking
):
    docs_df = make_dataframe(
        spark,
        "comment_docs",
        [{"doc_id": "d1", "comment_text": "", "star_rating": rating, "tags": tags}],
    )
    assert_rows(comments.predict_ratings(docs_df), [("d1", None, rating, False, stars)])
    suggestions_df = comments.suggest_tags(
        docs_df,
        make_dataframe(spark, "tag_catalog", [{"tag_name": "b"}, {"tag_name": "a"}]),
    )
    assert_rows(
        suggestions_df,
        [("d1", rank, False, tag) for rank, tag in enumerate(ranking, 1)],
    )


def test_tag_model_learns_hundreds_of_tags_and_ranks_unused_tags_last(spark):
    docs = [
        {
            "doc_id": f"d{n}",
            "comment_text": f"so {make_synthetic_word(n % 600)}",
            "tags": [f"t{n % 600}"],
        }
        for n in range(6000)
    ]
    catalog_df = make_dataframe(
        spark, "tag_catalog", [{"tag_name": f"t{n}"} for n in range(1000)]
    )
    top_suggestions_df = comments.suggest_tags(
        make_dataframe(spark, "comment_docs", docs), catalog_df
    ).where("suggestion_rank = 1")
    assert_rows(
        top_suggestions_df.select("doc_id", "suggested_tag"),
        [(doc["doc_id"], *doc["tags"]) for doc in docs],
    )
    single_doc_suggestions_df = comments.suggest_tags(
        make_dataframe(spark, "comment_docs", [{**docs[1], "tags": ["t700", "typed"]}]),
        catalog_df,
    )
    assert_rows(
        single_doc_suggestions_df.select("suggestion_rank", "suggested_tag"),
        [(1, "t700"), (2, "t0"), (3, "t1")],
    )


def test_tags_are_scored_and_ranked_within_bounded_partitions(spark):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    rows = [
        {
            "doc_id": f"d{n}",
            "comment_text": f"so {make_synthetic_word(n % 2)} {n}",
            "tags": [f"t{n % 2}"],
        }
        for n in range(20 * num_partitions)
    ]
    docs_df = make_dataframe(spark, "comment_docs", rows)
    catalog_df = make_dataframe(
        spark, "tag_catalog", [{"tag_name": f"t{n}"} for n in range(4)]
    )
    suggestions_df = comments.suggest_tags(docs_df, catalog_df, rows_per_task=100).drop(
        "is_holdout"
    )
    rankings = {f"d{n}": (n % 2, 1 - n % 2, 2) for n in range(len(rows))}
    expected = [
        (doc_id, rank, f"t{tag}")
        for doc_id, tags in rankings.items()
        for rank, tag in enumerate(tags, 1)
    ]
    assert_rows(suggestions_df, expected)
    plan = suggestions_df._jdf.queryExecution().executedPlan().toString()
    ranking_stage, shuffle = plan.split("Window [row_number", 1)[1].split("Exchange", 1)
    assert "Generate inline" in ranking_stage
    assert f", {num_partitions})" in shuffle.splitlines()[0]


def test_rating_gap_drivers_solve_the_ridge_equations(spark, data_root):
    docs_df, catalog_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("comment_docs", "tag_catalog")
    )
    catalog_df = catalog_df.union(
        make_dataframe(spark, "tag_catalog", [{"tag_name": "never used"}])
    )
    tag_names = [row.tag_name for row in catalog_df.collect()]
    rated_docs = [
        doc
        for doc in docs_df.collect()
        if doc.test_version in (A, B) and doc.star_rating in range(1, 6)
    ]
    design = np.array(
        [
            [
                1,
                doc.test_version == B,
                *(name in (doc.tags or ()) for name in tag_names),
            ]
            for doc in rated_docs
        ],
        float,
    )
    ratings = np.array([doc.star_rating for doc in rated_docs])
    is_version_b = design[:, 1] == 1
    _, unexplained_gap, *effects = np.linalg.solve(
        design.T @ design + np.diag([0, 0, *[1] * len(tag_names)]), design.T @ ratings
    )
    tag_shares = zip(
        design[~is_version_b, 2:].mean(axis=0), design[is_version_b, 2:].mean(axis=0)
    )
    total_gap = ratings[is_version_b].mean() - ratings[~is_version_b].mean()
    expected = [
        (name, a, b, effect, effect * (b - a), unexplained_gap, total_gap)
        for name, (a, b), effect in zip(tag_names, tag_shares, effects)
    ]
    assert_rows(rating_gap.decompose_rating_gap(docs_df, catalog_df), expected)
    assert_rows(
        rating_gap.decompose_rating_gap(
            docs_df.where(docs_df.test_version == A), catalog_df
        ),
        [],
    )


@pytest.mark.parametrize(
    "tags_of_a", [None, ["x"]], ids=["one arm's tag", "everybody's tag"]
)
def test_tag_collinear_with_version_or_intercept_has_zero_effect(spark, tags_of_a):
    rows = [("d1", A, 1, tags_of_a), ("d2", A, 3, tags_of_a), ("d3", B, 5, ["x", "x"])]
    docs_df = make_dataframe(
        spark,
        "comment_docs",
        [
            dict(zip(("doc_id", "test_version", "star_rating", "tags"), row))
            for row in rows
        ],
    )
    actual_df = rating_gap.decompose_rating_gap(
        docs_df, make_dataframe(spark, "tag_catalog", [{"tag_name": "x"}])
    )
    assert_rows(actual_df, [("x", float(bool(tags_of_a)), 1.0, 0.0, 0.0, 3.0, 3.0)])


def make_synthetic_word(index: int) -> str:
    return "w" + str(index).translate(str.maketrans("0123456789", "bcdfgjkqxz"))


def test_rare_theme_is_detected_in_large_vocabulary_and_boilerplate_is_ignored(spark):
    rng = random.Random(0)
    filler_words = [make_synthetic_word(n) for n in range(1100)]
    # Synthetic comments: unrelated words, a recurring complaint, and a sign-off that never appears on its own.
    texts = [
        " ".join(rng.sample(filler_words, 20)) + ". Kind regards" * (n % 5 == 0)
        for n in range(4000)
    ]
    texts += ["checkout crashes refund"] * 30
    docs = [
        {"doc_id": str(n), "test_version": B, "comment_text": text}
        for n, text in enumerate(texts)
    ]
    themes_df = themes.extract_comment_themes(
        make_dataframe(spark, "comment_docs", docs)
    ).select("top_terms", "reviews_b")
    assert_rows(themes_df, [(["checkout", "crashes", "refund"], 30)])


def test_distant_words_cooccurring_in_a_sentence_form_a_theme(spark):
    # Synthetic comments: two recurring word pairs, each separated by twelve unrelated words.
    word_pairs = [("checkout", "refund"), ("font", "tiny")] * 30
    texts = [
        " ".join([a, *(make_synthetic_word(12 * n + k) for k in range(12)), b])
        for n, (a, b) in enumerate(word_pairs)
    ]
    texts += [make_synthetic_word(n) for n in range(800, 1100)]
    docs = [
        {"doc_id": str(n), "test_version": B, "comment_text": text}
        for n, text in enumerate(texts)
    ]
    themes_df = themes.extract_comment_themes(
        make_dataframe(spark, "comment_docs", docs)
    ).select("top_terms", "reviews_b")
    assert_rows(themes_df, [(["checkout", "refund"], 30), (["font", "tiny"], 30)])


def test_word_pairs_are_counted_once_per_sentence_across_blocks(spark):
    words = [f"w{n}" for n in range(520)]
    sentences = [words, words[::-1], words[:257], words[:256], words[3:5], words[:1]]
    expected = Counter(
        (a, b) for sentence in sentences for a in sentence for b in sentence if a <= b
    )
    actual_df = themes._count_cooccurrences(
        spark.createDataFrame(
            [(sentence,) for sentence in sentences], "words array<string>"
        )
    )
    assert {(a, b): count for a, b, count in actual_df.collect()} == expected


def test_synthetic_themes_are_recovered_and_untagged_theme_is_flagged(spark):
    rng = random.Random(0)
    topics = {
        "shipping": ["parcel", "courier", "late", "delivery"],
        "price": ["price", "voucher", "cheap", "discount"],
    }
    # Synthetic comments: each is a sentence with three words sampled from one topic.
    docs = [
        {"doc_id": "blank", "test_version": A, "comment_text": " "},
        {"doc_id": "null", "test_version": B},
    ]
    for index in range(600):
        version = [A, B][index % 2]
        topic = "shipping" if rng.random() < (0.7 if version == A else 0.3) else "price"
        text = "The " + " ".join(rng.sample(topics[topic], 3)) + "!"
        docs.append(
            {
                "doc_id": str(index),
                "test_version": version,
                "comment_text": text,
                "tags": ["cost"] * (topic == "price"),
            }
        )
    themes_by_terms = {
        frozenset(row.top_terms): row
        for row in themes.extract_comment_themes(
            make_dataframe(spark, "comment_docs", docs)
        ).collect()
    }
    shipping, price = (themes_by_terms[frozenset(words)] for words in topics.values())
    assert (
        shipping.closest_tag,
        shipping.tag_coverage,
        price.closest_tag,
        price.tag_coverage,
    ) == (None, 0, "cost", 1)
    assert shipping.is_missed_by_tags and not price.is_missed_by_tags
    assert (
        shipping.reviews_a + price.reviews_a
        == shipping.reviews_b + price.reviews_b
        == 300
    )
    assert shipping.share_a > 2 * shipping.share_b and shipping.p_value < 0.001
