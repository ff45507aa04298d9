"""Secret detection and redaction using only Spark SQL functions.

Broad regexes extract candidates: private key blocks, long tokens, and values that are assigned to a name
or follow a credential keyword. Most are harmless. A random forest trained on labelled findings filters
out false positives using the candidate's length, character transitions, dictionary coverage, document
path and surrounding words. A quoted value is scored as a whole first; if it is not a secret, each
candidate inside it is scored separately. The trees are exported as array literals and evaluated with
Spark's array functions, so a scan is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from liftline import storage
from liftline.functions.reuse import with_pushdown_barrier
from liftline.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)

MASK = "[SECRET]"
DEFAULT_DICTIONARY_SIZE = 4096
MAX_TRAINING_ROWS = 50_000

# Common code and placeholder words that a dictionary built from prose would miss.
CODE_WORDS = """
    access account address api application auth buffer cache change check client config connection context count
    create data database default delete dummy element enabled error event example factory field file format get
    handler here host index input insert item key length list load local manager message method model name none null
    number object option output password path placeholder project provider read redacted replace request required
    response result sample secret server service session set string system table test text time token type update
    user value version write your
""".split()

_KEY_CHARACTER = "[A-Za-z0-9_+/-]"
_LONG_TOKEN = (
    _KEY_CHARACTER + r"{16,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}(?![^\s\"',;.)]))?"
)
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
_CREDENTIAL_KEYWORDS = """
    password passwd passphrase pwd secret token key bearer credential credentials auth authorization
""".split()
_CREDENTIAL = f"(?i:{'|'.join(_CREDENTIAL_KEYWORDS)})"
# A whole-keyword lookbehind is slow, so check the last three letters first to rule out most whitespace.
_CREDENTIAL_SUFFIX = "".join(
    f"[{''.join(sorted({word[index] for word in _CREDENTIAL_KEYWORDS}))}]"
    for index in (-3, -2, -1)
)
_AFTER_CREDENTIAL = (
    rf"\h(?<=(?i:{_CREDENTIAL_SUFFIX})\h)(?<={_CREDENTIAL}\h)(?:\h*+(?i:is)\h)?+"
)
_VALUE_PREFIX = rf"(?:(?<=[=:])|{_AFTER_CREDENTIAL})\h*+"
_VALUE_CHARACTER = r"""[^\s\h"'=:&,;]"""
# A key in brackets or at the end of a sentence is matched without the punctuation.
_PUNCTUATED_KEY = (
    rf"[(\[<`]*+(?:{_PRIVATE_KEY}|{_LONG_TOKEN}[.)\]>`]*+(?!{_VALUE_CHARACTER}))"
)
_VALUE = rf"(?!/|{_PUNCTUATED_KEY}){_VALUE_CHARACTER}{{8,}}+={{0,2}}"
# If a string contains a nested quoted credential, the inner match takes precedence.
_QUOTED_CHARACTER = rf"""(?!\2|{_CREDENTIAL}["']?\h*+[=:]\h*+(?!\2)["'])(?:\\.|.)"""
# In both patterns, group 1 captures a prefix that is not part of the candidate.
CANDIDATE_PATTERN = rf"""({_VALUE_PREFIX}["']?+){_VALUE}|(?<!{_KEY_CHARACTER})(?:{_PRIVATE_KEY}|{_LONG_TOKEN})"""
QUOTED_CANDIDATE_PATTERN = rf"""({_VALUE_PREFIX}(["']))(?!(?!/){_VALUE_CHARACTER}*+(?<!\\)\2)(?:{_QUOTED_CHARACTER}){{8,}}+(?=\2)"""

_CONTEXT_CHARACTERS = 40
# Documented key prefixes for common providers.
_PROVIDER_PREFIX = r"^(-+BEGIN|A[KS]IA[A-Z\d]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ)"
_CREDENTIAL_WORD = _CREDENTIAL + r"(?i:\W+is)?\W*$"
_URL_USERINFO = r"://[\w-]+:$"
_IDENTIFIER_WORD = r"(?i)(commit|revision|sha-?\d*|md5|hash|checksum|digest|etag|uuid|(\b|_)id|version|isbn)\W*$"
_SAMPLE_WORD = (
    "(?i)example|sample|dummy|placeholder|fake|redacted|changeme|your[_-]|xxxx"
)
_SAMPLE_PATH = "(?i)test|example|sample|fixture|docs?/|readme"
_SETTINGS_PATH = (
    r"(?i)\.env|conf|setting|secret|credential|\.(ya?ml|ini|toml|properties)$"
)


class Node(NamedTuple):
    """A tree node: go ``left`` if the feature is <= the threshold, else ``right``. A leaf points to itself."""

    feature: int
    threshold: float
    left: int
    right: int
    vote: float


@dataclass(frozen=True)
class Forest:
    """A flattened random forest: all nodes, the index of each tree's root, and the maximum depth."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    def mean_vote(self, features: Column) -> Column:
        """Score a feature array. Nodes are stored in array literals to avoid one plan expression per node."""
        field_types = ("int", "double", "int", "int", "double")
        feature, threshold, left, right, vote = map(
            _array_literal, zip(*self.nodes), field_types
        )
        steps = array_repeat(lit(0), self.depth)

        def descend(node: Column, _: Column) -> Column:
            return when(
                features[feature[node]] <= threshold[node], left[node]
            ).otherwise(right[node])

        def add_vote(total: Column, root: Column) -> Column:
            return total + vote[aggregate(steps, root, descend)]

        return aggregate(_array_literal(self.roots, "int"), lit(0.0), add_vote) / len(
            self.roots
        )


@dataclass(frozen=True)
class SecretModel:
    """A regex that matches dictionary words, and the random forest that scores candidates."""

    dictionary_pattern: str
    forest: Forest


def build_corpus_dictionary(
    documents: DataFrame, size: int = DEFAULT_DICTIONARY_SIZE
) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 12 lowercase ASCII letters in the corpus."""
    words = documents.select(
        explode(regexp_extract_all("text", lit("[a-z]{3,}+"), 0)).alias("word")
    )
    counts = words.filter(F.length("word") <= 12).groupBy("word").count()
    return [row.word for row in counts.orderBy(desc("count"), "word").take(size)]


def train(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 24,
    depth: int = 8,
) -> SecretModel:
    """Fit the random forest on at most ``max_training_rows`` distinct labelled findings, sampled by hash.

    Each finding has a ``candidate``, the text ``before`` and ``after`` it, a ``path`` and ``is_secret``.
    Rows with a null candidate or label are dropped. Raises ``ValueError`` if no rows remain.
    """
    pattern = _build_trie_pattern(
        sorted({word.lower() for word in (*CODE_WORDS, *dictionary) if word})
    )
    input_cols = ("candidate", "before", "after", "path")
    valid_findings = (
        findings.select(*input_cols, "is_secret")
        .dropna(subset=["candidate", "is_secret"])
        .fillna("")
        .distinct()
    )
    sample = valid_findings.orderBy(xxhash64(*input_cols)).limit(max_training_rows)
    features = _build_features(*map(col, input_cols), pattern).alias("features")
    with storage.temporary_folder(findings.sparkSession, "findings") as temp_dir:
        # Write to storage: caching would keep the upstream plan and the dictionary in every training job.
        examples = storage.stored(
            sample.select(features, col("is_secret").cast("double").alias("label")),
            temp_dir,
        )
        if examples.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=0
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    return SecretModel(pattern, _export_forest(model, depth, findings.sparkSession))


def scan(
    documents: DataFrame,
    model: SecretModel,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan for secrets and add ``n_candidates``, ``secrets`` and the ``redacted`` text.

    Each secret has a ``start`` (zero-based character offset), ``length`` and ``score``; its value is not
    included. ``path`` names the column holding the document's source, which may be null or missing.
    Null text has no candidates and stays null. Rows are scanned independently, so duplicates are
    preserved. Other columns pass through unless an output column of the same name replaces them. Texts
    are never truncated, and the threshold is inclusive. Empty input produces empty output.
    """
    source_path = (
        coalesce(col(path).cast("string"), lit(""))
        if path in documents.columns
        else lit("")
    )
    df = documents.select(
        *alias_passthrough_columns(documents), source_path.alias("path"), "text"
    )
    df = _with_scored_candidates(
        df, text_or_empty(), QUOTED_CANDIDATE_PATTERN, model, threshold
    )
    df = df.withColumns({"quoted": col("found"), "n_quoted": F.size("candidates")})

    # Mask the secrets found so far with quotes: offsets are preserved, and no candidate contains a quote.
    def mask_secret(gap: Column, index: Column) -> Column:
        candidate = get("candidates", index)
        mask = repeat(lit('"'), F.length(candidate))
        return concat_ws(
            "", gap, when(get("scores", index) >= threshold, mask).otherwise(candidate)
        )

    df = _with_scored_candidates(
        df,
        array_join(transform("gaps", mask_secret), ""),
        CANDIDATE_PATTERN,
        model,
        threshold,
    )
    df = df.withColumn(
        "found", with_pushdown_barrier(sort_array(concat("quoted", "found")))
    )
    output_cols = {
        "n_candidates": (col("n_quoted") + F.size("candidates")).cast("long"),
        "secrets": col("found"),
        "redacted": when(
            col("text").isNotNull(), _redact_secrets(col("text"), col("found"))
        ),
    }
    return df.select(restore_passthrough_columns(documents, output_cols))


def _with_scored_candidates(
    df: DataFrame, text: Column, pattern: str, model: SecretModel, threshold: float
) -> DataFrame:
    """Add the text's ``candidates``, the ``gaps`` around them, their ``scores`` and the secrets ``found``."""

    def extract_features(candidate: Column, index: Column) -> Column:
        # Include the previous candidate, which may be the name this value is assigned to.
        before = concat_ws("", get("candidates", index - 1), col("gaps")[index])
        return _build_features(
            candidate,
            before,
            col("gaps")[index + 1],
            col("path"),
            model.dictionary_pattern,
        )

    df = df.withColumn("searched", with_pushdown_barrier(text))
    df = df.withColumn(
        "matches",
        with_pushdown_barrier(regexp_extract_all("searched", lit(pattern), 0)),
    )
    has_matches = F.size("matches") > 0
    prefixes = when(
        has_matches, regexp_extract_all("searched", lit(pattern), 1)
    ).otherwise(col("matches"))
    df = df.withColumn("leads", with_pushdown_barrier(prefixes))
    candidates = zip_with(
        "matches", "leads", lambda match, prefix: substr(match, F.length(prefix) + 1)
    )
    df = df.withColumn("candidates", with_pushdown_barrier(candidates))
    # Candidate i lies between gaps i and i + 1.
    segments = when(has_matches, split("searched", pattern)).otherwise(
        array("searched")
    )
    df = df.withColumn(
        "gaps",
        with_pushdown_barrier(
            zip_with(segments, "leads", lambda a, b: concat_ws("", a, b))
        ),
    )

    df = df.withColumn("all_features", transform("candidates", extract_features))
    df = df.withColumn(
        "scores",
        with_pushdown_barrier(transform("all_features", model.forest.mean_vote)),
    )
    return df.withColumn("found", with_pushdown_barrier(_locate_secrets(threshold)))


def _redact_secrets(text: Column, secrets: Column) -> Column:
    """Replace each secret in the text with ``MASK``."""
    starts = array_prepend(
        transform(secrets, lambda secret: secret["start"] + secret["length"]), 0
    )
    ends = array_append(secrets["start"], F.length(text))
    return array_join(
        zip_with(starts, ends, lambda start, end: substr(text, start + 1, end - start)),
        MASK,
    )


def _build_features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary_pattern: str,
) -> Column:
    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    length = greatest(F.length(candidate), lit(1))
    before = regexp_replace(before, r"\h{2,}", " ")
    before = F.right(before, lit(_CONTEXT_CHARACTERS))
    after = F.left(after, lit(_CONTEXT_CHARACTERS))
    features = {
        "length": length,
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            r"[A-Za-z0-9](?=\p{Punct})|\p{Punct}(?=[A-Za-z0-9])"
        ),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "vowels": match_ratio("[AEIOUaeiou]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(candidate), dictionary_pattern, "")) / length,
        "provider_prefix": candidate.rlike(_PROVIDER_PREFIX),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "after_credential_word": before.rlike(_CREDENTIAL_WORD)
        | before.rlike(_URL_USERINFO),
        "after_identifier_word": before.rlike(_IDENTIFIER_WORD),
        "sample_word_inside": candidate.rlike(_SAMPLE_WORD),
        "sample_word_nearby": concat_ws(" ", before, after).rlike(_SAMPLE_WORD),
    }
    return array(*(value.cast("double") for value in features.values()))


def _locate_secrets(threshold: float) -> Column:
    """Compute each secret's start offset by accumulating gap and candidate lengths."""

    def accumulate(acc: Column, segment: Column) -> Column:
        start = acc["position"] + F.length(segment["gaps"])
        length = F.length(segment["candidates"])
        secret = struct(
            start.alias("start"),
            length.alias("length"),
            segment["scores"].alias("score"),
        )
        secrets = when(
            segment["scores"] >= threshold, array_append(acc["found"], secret)
        ).otherwise(acc["found"])
        return struct((start + length).alias("position"), secrets.alias("found"))

    empty_secrets = array().cast(
        "array<struct<start: int, length: int, score: double>>"
    )
    initial_state = struct(lit(0).alias("position"), empty_secrets.alias("found"))
    return aggregate(
        arrays_zip("gaps", "candidates", "scores"), initial_state, accumulate
    )["found"]


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a trie regex from sorted words that prefers the longest match."""
    branches = [
        re.escape(letter) + _build_trie_pattern([word[1:] for word in group])
        for letter, group in groupby(filter(None, words), lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' * ('' in words)}" if branches else ""


def _array_literal(values: Iterable[float], kind: str) -> Column:
    """Encode the values as a single literal; ``lit`` would create one expression per element."""
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def _export_forest(
    model: RandomForestClassificationModel, depth: int, spark: SparkSession
) -> Forest:
    """Build a ``Forest`` by collecting the model's saved node table, which is bounded by tree count and depth."""
    with storage.temporary_folder(spark, "forest") as temp_dir:
        model.save(f"{temp_dir}/model")
        saved_nodes = {
            (tree_id, node.id): node
            for tree_id, node in spark.read.parquet(f"{temp_dir}/model/data").collect()
        }
    node_indices = {key: index for index, key in enumerate(sorted(saved_nodes))}

    def convert_node(tree_id: int, node_id: int) -> Node:
        node = saved_nodes[tree_id, node_id]
        index = node_indices[tree_id, node_id]
        if node.leftChild < 0:
            return Node(
                0,
                0.0,
                index,
                index,
                sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1),
            )
        left = node_indices[tree_id, node.leftChild]
        right = node_indices[tree_id, node.rightChild]
        return Node(
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            left,
            right,
            0.0,
        )

    roots = tuple(node_indices[tree_id, 0] for tree_id in range(model.getNumTrees))
    return Forest(tuple(convert_node(*key) for key in node_indices), roots, depth)
