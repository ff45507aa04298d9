"""Quality filtering with a learned decision list, using only built-in Spark SQL functions.

Rules are learned one at a time by sequential covering, as in IREP and RIPPER: grow a conjunction of
threshold conditions on two thirds of the labelled documents, prune it on the rest, then remove the
documents it covers. The rules are short enough to read and compile to a single ordered CASE expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from liftline import storage
from liftline.functions.reuse import with_pushdown_barrier
from liftline.llm.corpus import (
    alias_passthrough_columns,
    sample_labelled_documents,
    restore_passthrough_columns,
    text_or_empty,
)
from liftline.llm.words import WHITESPACE_PATTERN, WORD_PATTERN

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_THRESHOLDS_PER_STATISTIC = 128
_TRAINING_ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        """Return the condition as a boolean expression on the statistic's column."""
        return (
            col(self.statistic) > self.threshold
            if self.above
            else col(self.statistic) <= self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )

    def first_match(self) -> Column:
        """Return a column with the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(_matches_rule(rule), _format_rule(rule))
        return case_expr


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.7,
    min_support: int = 3,
) -> DecisionList:
    """Learn rejection rules from at most ``max_training_rows`` labelled documents.

    Documents that fail the base checks are already rejected, so they are excluded. Training stops at
    the first rule that matches fewer than ``min_support`` bad documents or falls below
    ``min_precision`` on the held-out pruning set. Returns an empty decision list if there are no labels.
    """
    sample_df = _compute_statistics(
        sample_labelled_documents(documents, labels, max_training_rows), "good", "draw"
    )
    sample_df = sample_df.filter("NOT base_failed").select(
        (~col("good")).alias("bad"),
        (pmod("draw", lit(3)) > 0).alias("grows"),
        *(col(name).cast("double") for name in _rule_statistics()),
    )
    rules: list[Rule] = []
    with storage.temporary_folder(documents.sparkSession, "rules") as temp_dir:
        num_partitions = math.ceil(max_training_rows / _TRAINING_ROWS_PER_TASK)
        uncovered_df = storage.stored(sample_df.repartition(num_partitions), temp_dir)
        while len(rules) < max_rules and (
            unpruned_rule := _grow_rule(uncovered_df.filter("grows"), max_conditions)
        ):
            if not (
                rule := _prune_rule(
                    uncovered_df, unpruned_rule, min_precision, min_support
                )
            ):
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the base statistics, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a repeated trigram. A text fails the base checks if it has fewer than 50 words
    (including null or empty text) or if repeated trigrams cover more than half of its words.

    Rows are evaluated independently, without a shuffle. Existing columns with the output names are
    overwritten; other columns pass through. Texts are never truncated, and a value equal to a
    threshold does not count as above it. Empty input returns an empty DataFrame.
    """
    output_columns = [*BASE_STATISTICS, "base_failed", "rejected_by", "kept"]
    result_df = _compute_statistics(
        documents, *alias_passthrough_columns(documents)
    ).withColumn("rejected_by", rules.first_match())
    result_df = result_df.withColumn(
        "kept", with_pushdown_barrier(~col("base_failed") & col("rejected_by").isNull())
    )
    return result_df.select(
        restore_passthrough_columns(
            documents, {name: col(name) for name in output_columns}
        )
    )


def _compute_statistics(
    documents: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Compute text statistics, keeping ``passthrough_columns``. Spark prunes any unused statistics."""
    text_df = documents.select(*passthrough_columns, text_or_empty().alias("text"))
    tokenized_df = text_df.withColumns(
        {
            "words": array_remove(F.split("text", WHITESPACE_PATTERN), ""),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": F.length(array_join("words", "")),
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(col("words"), _count_repeated_words),
    }
    counts_df = tokenized_df.withColumns(
        {name: expr.cast("long") for name, expr in count_exprs.items()}
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return counts_df.withColumns(_rule_statistics()).withColumn(
        "base_failed", with_pushdown_barrier(base_failed)
    )


def _rule_statistics() -> dict[str, Column]:
    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return {
        "n_words": col("n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "repeated_line_share": safe_divide("n_dup_lines", size("lines")),
        "words_per_line": safe_divide("n_words", size("lines")),
        "capital_share": safe_divide(_count_matches(r"\p{Lu}"), "word_chars"),
        "digit_share": safe_divide(_count_matches("[0-9]"), "word_chars"),
        "exclamations_per_word": safe_divide(_count_matches("[!?]"), "n_words"),
        "full_stops_per_word": safe_divide(_count_matches(r"\."), "n_words"),
        "distinct_word_share": safe_divide(size(array_distinct("words")), "n_words"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, so the cost is O(n log n)."""

    def build_trigram(word: Column, i: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[i + 1], words[i + 2]).alias("key"),
            i.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["key"] == get(trigrams, i - 1)["key"]) | (
                trigram["key"] == get(trigrams, i + 1)["key"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate),
            lambda x: sequence(x["start"], x["start"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return _let(sort_array(transform(first_words, build_trigram)), count_covered_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _matches_rule(rule: Rule) -> Column:
    return reduce(lambda acc, condition: acc & condition.holds(), rule, lit(True))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def _candidate_thresholds(df: DataFrame) -> dict[str, list[float]]:
    """Return the midpoints between each statistic's adjacent quantiles, rounded to the rules' display precision."""
    names = list(_rule_statistics())
    probabilities = lit(
        [
            step / _THRESHOLDS_PER_STATISTIC
            for step in range(_THRESHOLDS_PER_STATISTIC + 1)
        ]
    )
    # Without an alias, the generated column name lists every probability, bloating each plan the session retains.
    quantiles = df.agg(
        *(percentile_approx(name, probabilities, 10**6).alias(name) for name in names)
    ).first()
    return {
        name: sorted(
            {
                float(f"{(low + high) / 2:.4g}")
                for low, high in zip(values, values[1:])
                if low < high
            }
        )
        for name, values in zip(names, quantiles)
        if values and values[0] < values[-1]
    }


def _grow_rule(df: DataFrame, max_conditions: int) -> Rule:
    """Grow a rule by greedily adding the condition with the highest FOIL gain while that gain is positive."""
    rule: Rule = ()
    thresholds = _candidate_thresholds(df)
    while thresholds and len(rule) < max_conditions:
        gain, condition, false_positives = max(
            _gains(df.filter(_matches_rule(rule)), thresholds), key=lambda x: x[0]
        )
        if gain <= 0:
            break
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _gains(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> list[tuple[float, Condition, int]]:
    """Return (FOIL gain, condition, number of good rows matched) for every candidate, using a single aggregation."""
    bin_exprs = [
        F.expr(
            f"size(filter(array({', '.join(f'{split!r}D' for split in splits)}), cut -> {name} > cut))"
        )
        for name, splits in thresholds.items()
    ]
    histogram_df = (
        df.select("bad", posexplode(array(*bin_exprs)))
        .groupBy("pos", "col", "bad")
        .count()
    )
    counts = defaultdict(
        int, {tuple(key): count for *key, count in histogram_df.collect()}
    )
    candidates = []
    for stat_index, (name, splits) in enumerate(thresholds.items()):
        (*cum_bad, total_bad), (*cum_good, total_good) = (
            accumulate(
                [
                    counts[stat_index, bin_index, label]
                    for bin_index in range(len(splits) + 1)
                ]
            )
            for label in (True, False)
        )
        for split, left_bad, left_good in zip(splits, cum_bad, cum_good):
            for above, bad, good in (
                (True, total_bad - left_bad, total_good - left_good),
                (False, left_bad, left_good),
            ):
                gain = (
                    bad
                    * math.log2(
                        bad * (total_bad + total_good) / (total_bad * (bad + good))
                    )
                    if bad
                    else 0.0
                )
                candidates.append((gain, Condition(name, above, split), good))
    return candidates


def _prune_rule(
    df: DataFrame, rule: Rule, min_precision: float, min_support: int
) -> Rule:
    """Return the rule prefix that scores best on the pruning set, or an empty rule if none meets the minimums."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    predicates = [
        F.expr(sql)
        for sql in ("bad", "NOT bad", "bad AND NOT grows", "NOT bad AND NOT grows")
    ]
    counts_df = df.agg(
        *(
            array(
                *(
                    count_if(_matches_rule(prefix) & predicate)
                    for predicate in predicates
                )
            )
            for prefix in prefixes
        )
    )
    scores = {
        prefix: held_out_bad - held_out_good
        for prefix, (bad, good, held_out_bad, held_out_good) in zip(
            prefixes, counts_df.first()
        )
        if bad >= max(min_support, min_precision * (bad + good))
        and held_out_bad >= max(1, min_precision * (held_out_bad + held_out_good))
    }
    return max(scores, key=scores.get, default=())
