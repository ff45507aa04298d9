"""Models that predict ratings and tags from comment text, for reviews that lack them."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    md5,
    pmod,
    struct,
    unhex,
)

from liftline import storage
from liftline.experiment import VERSION_COL
from liftline.functions.text import tokenize
from liftline.models.holdout import is_holdout
from liftline.operators.feedback import valid_rating
from liftline.operators.ordering import top_n_per_group
from liftline.operators.skew import (
    ROWS_PER_TASK,
    prepare_for_skew_join,
    estimate_num_partitions,
)
from liftline.operators.tags import tag_set

_HASH_BUCKETS = 1 << 14
_NEUTRAL_RATING = 3.0
# Ridge penalty, expressed as a pseudo-count of neutral comments containing each word.
_PRIOR_COMMENTS = 3.0
# Weight of the all-tag word frequencies when smoothing each tag's frequencies, since most words in a comment
# are unrelated to any one of its tags. Chosen by cross-validation on training reviews.
_BACKGROUND_WEIGHT = 0.8


def predict_ratings(docs: DataFrame) -> DataFrame:
    """Predict a rating from 1 to 5 for each comment, using ridge regression on hashed tokens."""
    comments = _prepare_comments(docs)
    is_training = ~col("is_holdout") & valid_rating().isNotNull()
    train_size = comments.filter(is_training).count()
    stars = lit(_NEUTRAL_RATING)
    if train_size:
        comments = Normalizer(inputCol="words", outputCol="features").transform(
            _with_hashed_tokens(comments)
        )
        estimator = LinearRegression(
            labelCol="star_rating",
            regParam=_PRIOR_COMMENTS / train_size,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        comments = estimator.fit(comments.filter(is_training)).transform(comments)
        stars = least(greatest("prediction", lit(1.0)), lit(5.0))
    return comments.select(
        "doc_id",
        VERSION_COL,
        "star_rating",
        "is_holdout",
        stars.alias("predicted_stars"),
    )


def suggest_tags(
    docs: DataFrame,
    tag_catalog: DataFrame,
    top_n: int = 3,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Suggest the most likely catalogue tags for each comment, using naive Bayes on its words.

    The model is a table with one row per co-occurring word and tag, so it scales to any number of
    either. A tag that shares no word with a comment is scored on its prior alone, so only the most
    frequent tags can be selected that way. Tags absent from the training data rank last, alphabetically.
    Texts are scored in blocks of at most roughly ``rows_per_task`` (text, tag) pairs.
    """
    comments = _prepare_comments(docs).withColumn("text_id", unhex(md5("comment_text")))
    examples = comments.filter("NOT is_holdout").select(
        "comment_text", explode(tag_set()).alias("tag_name")
    )
    tag_counts = tag_catalog.join(
        examples.groupBy("tag_name").count(), "tag_name", "left"
    )
    priors = storage.checkpoint(
        tag_counts.select("tag_name", log("count").alias("prior"))
    )
    cooccurrences = (
        examples.select("tag_name", _explode_words())
        .groupBy("tag_name", "word")
        .count()
    )
    word_weights = _compute_log_likelihood_ratios(
        cooccurrences.join(priors, "tag_name")
    )

    texts = comments.select("text_id", "comment_text").distinct()
    frequent_tags = priors.orderBy(desc("prior"), "tag_name").limit(top_n)
    num_blocks = estimate_num_partitions(
        comments, priors.filter("prior IS NOT NULL").count() + top_n, rows_per_task
    )
    scores = _score_tags(texts, word_weights, frequent_tags, num_blocks)
    top_tags = top_n_per_group(
        scores, ["block", "text_id"], [desc("score"), "tag_name"], top_n
    )
    return comments.join(prepare_for_skew_join(top_tags), "text_id").select(
        "doc_id",
        col("rank").alias("suggestion_rank"),
        "is_holdout",
        col("tag_name").alias("suggested_tag"),
    )


def _score_tags(
    texts: DataFrame, word_weights: DataFrame, frequent_tags: DataFrame, num_blocks: int
) -> DataFrame:
    """Score each text against its words' tags and the most frequent tags, partitioned by ``block``.

    Each word is shuffled once per block, with an array of the block's texts that contain it and an array of
    its tags. The arrays are only exploded in the block's task, which aggregates them without another shuffle.
    """
    tags = collect_list(struct("tag_name", "prior", "weight")).alias("tags")
    # The most frequent tags use the empty string as their join key. It is never a token and is added to every text.
    defaults = frequent_tags.withColumns({"word": lit(""), "weight": lit(0.0)})
    tags_by_word = word_weights.unionByName(defaults).groupBy("word").agg(tags)
    texts_by_word = (
        texts.withColumn("block", pmod(F.hash("text_id"), lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .select("block", "text_id", _explode_words(""))
        .groupBy("block", "word")
        .agg(collect_list("text_id").alias("text_ids"))
    )
    return (
        texts_by_word.join(prepare_for_skew_join(tags_by_word), "word")
        .repartitionById(num_blocks, "block")
        .select("block", explode("text_ids").alias("text_id"), "tags")
        .select("block", "text_id", inline("tags"))
        .groupBy("block", "text_id", "tag_name")
        .agg(F.round(F.max("prior") + F.sum("weight"), 9).alias("score"))
    )


def _explode_words(*extra_words: str) -> Column:
    words = array_union(tokenize(col("comment_text")), array(*map(lit, extra_words)))
    return explode(words).alias("word")


def _compute_log_likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio under a tag, relative to a tag it never co-occurs with."""
    counts = storage.checkpoint(counts)
    per_tag, per_word = (
        counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}"))
        for key in ("tag_name", "word")
    )
    lift = (
        col("count")
        / col("of_tag_name")
        / (col("of_word") / counts.agg(F.sum("count")).scalar())
    )
    joined = counts.join(prepare_for_skew_join(per_tag), "tag_name").join(
        prepare_for_skew_join(per_word), "word"
    )
    weight = log1p(lift * (1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT).alias("weight")
    return storage.kept(joined.select("word", "tag_name", "prior", weight), "tag_model")


def _prepare_comments(docs: DataFrame) -> DataFrame:
    return docs.filter(col("comment_text").isNotNull()).withColumn(
        "is_holdout", is_holdout("doc_id")
    )


def _with_hashed_tokens(comments: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="words", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hasher.transform(
        comments.withColumn("tokens", tokenize(col("comment_text")))
    )
