"""Tests for base statistics against reference SQL, and for learned rules on held-out documents."""

from __future__ import annotations

import pytest

from liftline.llm import queries
from liftline.llm.corpus import read_table
from liftline.llm.quality_rules import (
    BASE_STATISTICS,
    Condition,
    DecisionList,
    apply_rules,
    learn_rules,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    add_conflicting_columns,
)


def test_statistics_match_hand_computed_values(spark):
    texts = [None, "a b c a b c d", "x x x x", "é🙂 #|\n\n é\né🙂 #|\n \n \n"]
    result_df = apply_rules(documents(spark, texts), DecisionList()).select(
        *BASE_STATISTICS, "kept"
    )
    expected = [(0, 0, 0, 0, 0), (7, 7, 0, 0, 6), (4, 4, 0, 0, 4), (5, 9, 4, 1, 0)]
    assert_rows(result_df, [(*row, False) for row in expected])


def test_statistics_match_sql_for_edge_case_and_long_texts(spark, tmp_path):
    repeated = prose(1, 25)
    boundary_texts = [
        prose(2, 49),
        prose(2, 50),
        f"{repeated} {prose(3, 50)} {repeated}",
        f"{repeated} {prose(3, 49)} {repeated}",
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *boundary_texts, prose(4, 20_000) * 2, "la " * 30_000]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = apply_rules(docs_df, DecisionList()).select(
        "doc_id", *BASE_STATISTICS, "base_failed"
    )
    assert_matches_sql(result_df, queries.BASE_STATISTICS_SQL, tmp_path)


def test_reports_first_matching_rule_and_preserves_other_columns(spark):
    rules = DecisionList(
        (
            (Condition("n_words", True, 80), Condition("n_words", False, 95)),
            (Condition("n_words", True, 70),),
        )
    )
    docs_df = documents(
        spark, [prose(1, 60), prose(1, 60), prose(2, 75), prose(3, 90)], [1, 1, None, 2]
    )
    result_df = apply_rules(
        add_conflicting_columns(docs_df, "kept", "words", "row"), rules
    ).select("kept", "rejected_by", "words")
    reasons = [None, None, "n_words > 70", "n_words > 80 and n_words <= 95"]
    assert_rows(result_df, [(reason is None, reason, "words") for reason in reasons])


def test_learns_conjunction_and_independent_rule_despite_label_noise(spark):
    # Synthetic low-quality examples are long uppercase texts and symbol-heavy texts. Short uppercase texts are fine.
    texts, true_labels = [], []
    for n in range(900):
        is_long = n % 2
        is_uppercase = n % 3 == 0
        has_symbols = n % 7 == 0
        text = prose(n, 200 + n % 40 if is_long else 60 + n % 40).replace(
            "a", "#" if has_symbols else "a"
        )
        texts.append(text.upper() if is_uppercase else text)
        true_labels.append(not (has_symbols or (is_long and is_uppercase)))
    docs_df = documents(spark, texts)
    rules = learn_rules(
        docs_df,
        make_labels_df(
            spark, [(n, int(true_labels[n] != (n % 41 == 0))) for n in range(600)]
        ),
    )
    held_out_rows = apply_rules(docs_df, rules).filter("doc_id >= 600").collect()
    assert 2 <= len(rules.rules) <= 4 and max(map(len, rules.rules)) >= 2, str(rules)
    assert sum(
        row.kept == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows), str(rules)


@pytest.mark.parametrize(
    "marks", [[], [(0, None), (None, 0), (99, 0)], [(n, 1) for n in range(9)]]
)
def test_learns_no_rules_without_low_quality_examples(spark, marks):
    assert (
        learn_rules(
            documents(spark, [prose(n, 60 + n) for n in range(9)]),
            make_labels_df(spark, marks),
        )
        == DecisionList()
    )


def test_verdict_query_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.drop("kept", "rejected_by"), queries.BASE_STATISTICS_SQL, data_dir
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("kept != (quality = 1)").count() <= 2
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
