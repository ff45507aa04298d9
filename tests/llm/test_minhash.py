"""Tests for MinHash near-duplicate clustering against brute-force pairwise similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import queries
from liftline.llm.corpus import read_table
from liftline.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from liftline.llm.shingles import Shingles
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words_of,
)


def weights(text: str | None, width: int = 5) -> Counter:
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = (
        Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
        if x.keys() & y.keys()
        else {}
    )
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def cluster_by_brute_force(texts: list[str | None]) -> list[tuple[int, int, bool]]:
    cluster_ids, shingle_weights = list(range(len(texts))), list(map(weights, texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and probability_jaccard(shingle_weights[a], shingle_weights[b])
            >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = words_of(text)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abC"), min_size=1, max_size=30).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = Shingles(pa.array(texts), 2)
    expected = probability_jaccard(*(weights(text, 2) for text in texts))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 1] >= expected - 1e-12


@pytest.mark.parametrize(
    "pair",
    [
        ("a a a a a a b c", "a b b b b b b c"),
        (prose(1, 900), prose(1, 600)),
        ("a", "b"),
    ],
)
def test_sketch_collision_rate_approximates_probability_jaccard(pair):
    first, second = Shingles(pa.array(pair), 1).sketches(4096)
    assert (first == second).mean() == pytest.approx(
        probability_jaccard(*(weights(text, 1) for text in pair)), abs=0.03
    )
    assert (Shingles(pa.array(pair[:1]), 1).sketches(4096) == first).all()


def test_clusters_match_brute_force_when_large_group_is_split_into_blocks(spark):
    rng = random.Random(0)
    original = prose(0, 150)
    shared_prefix = prose(1, 60)
    texts = [apply_random_edits(original, rng.randint(0, 6), rng) for _ in range(90)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    texts += [f"{shared_prefix} {prose(n, 25)}" for n in range(2, 40)]
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        *EDGE_CASE_TEXTS,
        prose(99, 20_000),
        apply_random_edits(prose(99, 20_000), 100, rng),
    ]
    rng.shuffle(texts)
    assert_rows(
        cluster_near_duplicates(
            documents(spark, texts), MinHashConfig(block_documents=6)
        ),
        cluster_by_brute_force(texts),
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a = prose(1, 104)
    b = prose(2, 104)
    c = prose(3, 60)
    at_threshold = " ".join(words_of(a)[:84]).upper()
    below_threshold = " ".join(words_of(b)[:83])
    texts = [a, at_threshold, a, b, b, below_threshold, c, c, "", None]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [5, 3, None, 6, 6, 7, None, None, 8, 9]),
        "key",
        "kept",
        "place",
    )
    expected = [
        (3, at_threshold),
        (6, b),
        (7, below_threshold),
        (None, c),
        (8, ""),
        (9, None),
    ]
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, "key", "kept", "place") for row in expected],
    )


def test_keeps_unrelated_texts_with_same_id(spark):
    a, b, c = (prose(seed, 80) for seed in range(3))
    docs_df = documents(spark, [a, a, b, b, c, c], [1, 5, 5, 3, 5, 5])
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs_df, "owner", "stand_in")
    )
    assert_rows(
        deduplicated_df,
        [(*row, "owner", "stand_in") for row in [(1, a), (3, b), (5, c)]],
    )
    assert_rows(
        cluster_near_duplicates(docs_df).groupBy("class_id").count().select("count"),
        [(2,)] * 3,
    )


def test_near_duplicate_query_on_sample_data(spark, data_root):
    texts = [
        row.text
        for row in sorted(
            read_table(spark, data_root / "sf0.001", "documents").collect()
        )
    ]
    assert_rows(
        queries.near_duplicate_documents(spark, data_root / "sf0.001"),
        cluster_by_brute_force(texts),
    )
