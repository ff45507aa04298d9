"""Theme extraction from free-text comments, using community detection on a word co-occurrence graph.

Sentences are too short for per-document topic models such as LDA. Instead, word pairs that co-occur
more often than expected by chance form edges, and the graph is contracted level by level: words into
phrases, phrases into themes. The vocabulary is not capped and the number of themes is inferred from
the data, so a rare complaint with distinctive vocabulary is detected as reliably as a common one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.functions.reuse import with_pushdown_barrier
from liftline.functions.text import tokenize
from liftline.operators.components import connected_components
from liftline.operators.feedback import valid_rating
from liftline.operators.ordering import top_n_per_group
from liftline.operators.tags import compare_shares, reviews_per_arm, tag_set

LANGUAGES = (
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "russian",
    "spanish",
)

_SENTENCE_END = r"[.!?\n。！？]+"
# Words per block when generating pairs, so that a very long sentence is spread across tasks.
_BLOCK_SIZE = 256
# Thresholds for an edge between two words: co-occurrence count, standard deviations above chance, and correlation.
_MIN_MEETINGS = 3
_MIN_DEVIATIONS = 4
_MIN_CORRELATION = 0.06
# Minimum normalised edge weight required to merge two communities.
_MIN_SHARED_WEIGHT = 0.05
# A theme must be the only community in enough of its comments. This filters out greetings and stock phrases.
_MIN_SOLE_COMMENTS, _MIN_SOLE_SHARE = 3, 0.03
_TOP_TERMS = 8
# A tag covers a theme if its share of the theme's reviews exceeds its base rate by at least this much.
_MIN_TAG_EXCESS = 0.1


def extract_comment_themes(
    docs: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Return one row per theme with its top terms, its share of comments per arm and a test of the difference.

    Each ``theme`` is labelled with its most frequent word; stop words for ``languages`` are excluded.
    Each sentence is assigned to the theme that matches the most of its words. ``closest_tag`` is the tag
    whose share of the theme's reviews (``tag_coverage``) most exceeds its base rate across all reviews.
    ``is_missed_by_tags`` is true if no tag is sufficiently over-represented.
    """
    comments = docs.filter(experiment.is_arm & col("comment_text").isNotNull())
    with storage.temporary_folder(docs.sparkSession, "themes") as temp_dir:
        sentences = storage.stored(_tokenise_sentences(comments, languages), temp_dir)
        communities = _detect_communities(
            _build_cooccurrence_graph(sentences, temp_dir), temp_dir
        )
        words = sentences.select(
            "doc_id", "sentence_no", explode("words").alias("word")
        )
        mentions = storage.stored(words.join(communities, "word"), temp_dir)
        mentions = mentions.join(
            storage.stored(_filter_theme_groups(mentions), temp_dir), "group"
        )
        review_themes = _get_review_themes(mentions).join(comments, "doc_id")
        themes = (
            _label_themes(mentions)
            .join(_summarise_themes(review_themes, comments, experiment), "group")
            .drop("group")
        )
        return storage.checkpoint(compare_shares(themes, comments, experiment))


def _tokenise_sentences(comments: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each sentence's distinct ``words`` in their original order, with stop words removed."""
    stop_words = " ".join(
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="content",
        stopWords=stop_words.replace("'", " ").split(),
    )
    sentences = comments.select(
        "doc_id",
        posexplode(split("comment_text", _SENTENCE_END)).alias("sentence_no", "text"),
    )
    tokenised = remover.transform(
        sentences.withColumn("tokens", array_distinct(tokenize(col("text"))))
    )
    words = with_pushdown_barrier(col("content")).alias("words")
    return tokenised.select("doc_id", "sentence_no", words).filter("size(words) > 0")


def _count_cooccurrences(sentences: DataFrame) -> DataFrame:
    """Count the sentences containing both ``a`` and ``b``, for each word pair with ``a <= b``."""
    word_sets = sentences.groupBy(sort_array("words").alias("words")).agg(
        count("*").alias("copies")
    )
    block_offsets = word_sets.withColumn(
        "a", explode(sequence(lit(1), size("words"), lit(_BLOCK_SIZE)))
    )
    block_offsets = block_offsets.withColumn(
        "b", explode(sequence("a", size("words"), lit(_BLOCK_SIZE)))
    )
    block_pairs = block_offsets.select(
        "copies",
        *(F.slice("words", col(side), _BLOCK_SIZE).alias(side) for side in "ab"),
    )
    # Blocks are far smaller than the pairs they explode into, so size-based partitioning would put them in one task.
    block_pairs = block_pairs.repartition(
        int(sentences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    word_pairs = (
        block_pairs.withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("a <= b")
    )
    return word_pairs.groupBy("a", "b").agg(F.sum("copies").alias("count"))


def _build_cooccurrence_graph(sentences: DataFrame, temp_dir: str) -> DataFrame:
    """Build symmetric edges weighted by co-occurrences above chance. Self-loops are weighted by sentence count."""
    pair_counts = storage.stored(_count_cooccurrences(sentences), temp_dir)
    word_counts = pair_counts.filter("a = b").select("a", col("count").cast("double"))
    count_product = col("uses_a") * col("uses_b")
    expected = count_product / max(sentences.count(), 1)
    excess = col("count") - expected
    is_related = (excess > _MIN_DEVIATIONS * sqrt(expected)) & (
        excess > _MIN_CORRELATION * sqrt(count_product)
    )
    return (
        pair_counts.filter(col("count") >= _MIN_MEETINGS)
        .join(word_counts.toDF("a", "uses_a"), "a")
        .join(word_counts.toDF("b", "uses_b"), "b")
        .withColumn(
            "weight",
            when(col("a") == col("b"), col("count")).when(is_related, ceil(excess)),
        )
        .filter(col("weight").isNotNull())
        .selectExpr("inline(array_distinct(array((a, b), (b AS a, a AS b))))", "weight")
    )


def _detect_communities(edges: DataFrame, temp_dir: str) -> DataFrame:
    """Assign each ``word`` to a community (``group``), merging nearest neighbours while modularity increases."""
    edges = storage.stored(edges, temp_dir)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    communities = edges.filter("a = b").select(
        col("a").alias("word"), col("b").alias("group")
    )
    volume_product = col("volume_a") * col("volume_b")
    normalised_weight = col("weight") / sqrt(volume_product)
    while True:
        volumes = storage.stored(
            edges.groupBy("a").agg(F.sum("weight").cast("double").alias("volume")),
            temp_dir,
        )
        nearest_neighbours = (
            edges.filter("a != b")
            .join(volumes.toDF("a", "volume_a"), "a")
            .join(volumes.toDF("b", "volume_b"), "b")
            .filter(
                (col("weight") > volume_product / total_weight)
                & (normalised_weight >= _MIN_SHARED_WEIGHT)
            )
            .groupBy("a")
            .agg(F.max(struct(normalised_weight, "b"))["b"].alias("b"))
        )
        merges = connected_components(nearest_neighbours)
        if merges.isEmpty():
            return communities
        communities = _apply_merges(communities, "group", merges)
        contracted = _apply_merges(
            _apply_merges(edges, "a", merges), "b", merges
        ).groupBy("a", "b")
        edges = storage.stored(
            contracted.agg(F.sum("weight").alias("weight")), temp_dir
        )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "component"), column, "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _filter_theme_groups(mentions: DataFrame) -> DataFrame:
    """Return the communities that qualify as themes, excluding stock phrases."""
    comment_groups = mentions.groupBy("doc_id").agg(
        collect_set("group").alias("groups")
    )
    threshold = greatest(count("*") * _MIN_SOLE_SHARE, lit(_MIN_SOLE_COMMENTS))
    grouped = comment_groups.withColumn("group", explode("groups")).groupBy("group")
    return (
        grouped.agg((count_if(size("groups") == 1) >= threshold).alias("is_theme"))
        .filter("is_theme")
        .select("group")
    )


def _get_review_themes(mentions: DataFrame) -> DataFrame:
    """Return distinct (review, theme) pairs, using the dominant theme of each sentence."""
    # Repartition by document once so the following aggregations need no further shuffle.
    counts = (
        mentions.repartition("doc_id").groupBy("doc_id", "sentence_no", "group").count()
    )
    sentence_themes = counts.groupBy("doc_id", "sentence_no").agg(
        F.max(struct("count", "group"))["group"].alias("group")
    )
    return sentence_themes.drop("sentence_no").distinct()


def _label_themes(mentions: DataFrame) -> DataFrame:
    word_counts = mentions.groupBy("group", "word").count()
    top_words = top_n_per_group(
        word_counts, ["group"], [desc("count"), "word"], _TOP_TERMS
    )
    terms = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("group").agg(
        terms[0].alias("theme"), terms.alias("top_terms")
    )


def _summarise_themes(
    review_themes: DataFrame, comments: DataFrame, experiment: Experiment
) -> DataFrame:
    """Compute each theme's closest tag, mean rating and review count per arm."""
    base_rates = (
        comments.select(explode(tag_set()).alias("tag"))
        .groupBy("tag")
        .agg((count("*") / comments.agg(count("*")).scalar()).alias("base_rate"))
    )
    # Append a null tag to every review so the null-tag rows hold the per-theme totals.
    counts = storage.checkpoint(
        review_themes.withColumn("tag", explode(array_append(tag_set(), lit(None))))
        .groupBy("group", "tag")
        .agg(
            count("*").alias("size"),
            avg(valid_rating()).alias("average_star_rating"),
            *reviews_per_arm(experiment),
        )
    )
    totals = counts.filter(col("tag").isNull()).withColumnRenamed("size", "theme_size")
    coverage = (col("size") / col("theme_size")).alias("coverage")
    closest_tags = (
        counts.join(base_rates, "tag")
        .join(totals.select("group", "theme_size"), "group")
        .groupBy("group")
        .agg(
            F.max(
                struct((coverage - col("base_rate")).alias("excess"), "tag", coverage)
            ).alias("closest")
        )
    )
    return totals.join(closest_tags, "group", "left").select(
        "group",
        col("closest.tag").alias("closest_tag"),
        coalesce("closest.coverage", lit(0.0)).alias("tag_coverage"),
        coalesce(col("closest.excess") < _MIN_TAG_EXCESS, lit(True)).alias(
            "is_missed_by_tags"
        ),
        "average_star_rating",
        "reviews_a",
        "reviews_b",
    )
