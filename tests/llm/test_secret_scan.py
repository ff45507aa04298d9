"""Tests for the secret scanner on values outside its training data. All credentials here are synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest

from liftline.llm import queries, secret_scan
from liftline.llm.corpus import read_table
from liftline.llm.secret_examples import (
    generate_synthetic_findings,
    train_baseline_model,
)
from liftline.llm.secret_scan import MASK
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def make_random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_baseline_model(documents(spark, [prose(0, 3000), None]))


def test_redacts_credentials_and_preserves_benign_candidates(spark, model):
    digest = make_random_string(40, "0123456789abcdef")
    secrets = [
        ('é🙂 api_key = "{}" and more', digest),
        ("login with password={} today", make_random_string(12)),
        ("{}", "ghp_" + make_random_string(36)),
        (
            "the key {}, which leaked",
            "AKIA" + make_random_string(16, string.ascii_uppercase + "234567"),
        ),
        (
            "use\n{}\nto sign",
            f"\n{make_random_string(64)}\n".join(
                f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
            ),
        ),
        (
            "no digits in {} at all",
            "AKIA" + make_random_string(16, string.ascii_uppercase),
        ),
        ("connect to mysql://admin:{} now", make_random_string(14) + "@db"),
        ("https://host.example/feed?page=2&token={}&sort=new", make_random_string(32)),
    ]
    benign_texts = [
        f"fixed in commit {digest} today",
        'api_key = "your_api_key_here"',
        "call connectionFactoryManager with DEFAULT_REQUEST_BUFFER_LENGTH",
        "request_id: 3f2a9c1e-7b4d-4e0a-9c55-0d8e6f1a2b3c",
        "order 4000123412341234 of quirosatuvewimeno",
    ]
    texts = [template.format(value) for template, value in secrets] + benign_texts
    results = sorted(secret_scan.scan(documents(spark, texts), model).collect())
    assert all(row.n_candidates for row in results)
    assert [row.redacted for row in results] == [
        template.format(MASK) for template, _ in secrets
    ] + benign_texts
    detected_values = [
        row.text[secret.start : secret.start + secret.length]
        for row in results
        for secret in row.secrets
    ]
    assert detected_values == [value for _, value in secrets]


def test_fully_redacts_passwords_across_quoting_and_separator_styles(spark, model):
    # These passwords and keys are synthetic test data.
    secrets = [
        ('password="{}"', "Xk9#pL2v&Qz7!mN"),
        ('é🙂 password="{}" and more', "ab3&Xk9#pL2vQz"),
        ("'secret':\t'{}', next", 'q7,Zp;4:K=x "9Lm'),
        ('password = "{}"', r"Xk9#pL2v\"Qz7!mN"),
        ("""run="login password='{}' now" """, "ab3&Xk9#pL2vQz"),
        *(
            (f"my password{sep}{{}} today", "Xk9#pL2vQz")
            for sep in (":\t", ":  ", "\t", "  ", " is ", " " * 300)
        ),
        ("the secret password={} today", make_random_string(12)),
        (
            'link="https://host.org/feed?page=2&token={}&sort=new"',
            make_random_string(32),
        ),
        ("the key ({}).", "ghp_" + make_random_string(36)),
    ]
    benign_texts = [
        "a password is required.",
        "the key differences remain",
        'title="Rain, wind and more rain"',
    ]
    texts = [template.format(value) for template, value in secrets] + benign_texts
    expected = [template.format(MASK) for template, _ in secrets] + benign_texts
    results = sorted(
        secret_scan.scan(documents(spark, [*texts, "\n".join(texts)]), model).collect()
    )
    assert [row.redacted for row in results] == [*expected, "\n".join(expected)]
    detected_values = [
        row.text[secret.start : secret.start + secret.length]
        for row in results
        for secret in row.secrets
    ]
    assert detected_values == [value for _, value in secrets] * 2


def test_classifies_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(
        spark, rows_per_kind=40, seed=1
    ).selectExpr("*", "concat(before, candidate, after) AS text")
    results = (
        secret_scan.scan(held_out_df, model, path="path")
        .select("is_secret", "secrets")
        .collect()
    )
    for label in (True, False):
        correct = [
            bool(row.secrets) == label for row in results if row.is_secret == label
        ]
        assert sum(correct) >= 0.96 * len(correct)


def test_preserves_edge_case_rows_and_fully_scans_long_text(spark, model):
    long_text = (prose(1, 200) + " token={0}\n") * 200
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "one", long_text.format(make_random_string(24))],
        [None, 1] * 6,
    )
    scanned_df = secret_scan.scan(
        add_conflicting_columns(docs_df, "gaps", "secrets", "path"), model
    )
    expected = [(text, 0, "gaps") for text in [*EDGE_CASE_TEXTS, "one"]] + [
        (long_text.format(MASK), 200, "gaps")
    ]
    assert_rows(scanned_df.selectExpr("redacted", "size(secrets)", "gaps"), expected)
    assert secret_scan.scan(documents(spark, []), model).collect() == []


def test_custom_model_learns_to_classify_by_path(spark):
    # Synthetic labels: the same values are secrets in a config file but benign in test fixtures.
    findings_df = spark.range(60).selectExpr(
        "md5(string(id DIV 2)) AS candidate",
        "'key=' AS before",
        "string(NULL) AS after",
        "id % 2 = 0 AS is_secret",
    )
    findings_df = findings_df.selectExpr(
        "*", "if(is_secret, '.env', 'tests/data') AS path"
    )
    custom_model = secret_scan.train(findings_df, trees=1)
    scanned_df = secret_scan.scan(
        findings_df.selectExpr("*", "before || candidate AS text"),
        custom_model,
        path="path",
    )
    assert all(bool(row.secrets) == row.is_secret for row in scanned_df.collect())
    with pytest.raises(ValueError, match="no labelled findings"):
        secret_scan.train(findings_df.limit(0))


def test_synthetic_findings_are_not_inlined_in_query_plan(spark):
    assert (
        len(generate_synthetic_findings(spark)._jdf.queryExecution().toString()) < 5000
    )


def test_larger_forest_adds_no_branches_to_query_plan(spark, model):
    stump = secret_scan.train(
        generate_synthetic_findings(spark, rows_per_kind=2), trees=1, depth=1
    )
    stump_plan, forest_plan = (
        secret_scan.scan(documents(spark, ["one"]), classifier)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for classifier in (stump, model)
    )
    assert forest_plan.count("CASE WHEN") == stump_plan.count("CASE WHEN")


def test_findings_query_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    secret_pattern = re.compile(
        r'(?i)AKIA[A-Z0-9]{16}|token = "[0-9a-f]{40}|password=[0-9a-f]{18}'
    )
    expected = [
        (row.doc_id, len(secret_pattern.findall(row.text)))
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    findings_df = queries.secret_findings(spark, data_dir)
    assert_rows(findings_df.select("doc_id", "n_secrets"), expected)
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
