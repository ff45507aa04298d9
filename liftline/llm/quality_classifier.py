"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but quality issues are often local, so each document is modelled as a bag of passages.
Passages are encoded, pooled with gated attention, and scored by a logistic layer. All three stages are
trained jointly on the document labels, and the attention weights show which passages drove the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from liftline import storage
from liftline.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from liftline.llm.corpus import sample_labelled_documents
from liftline.llm.passages import NUM_FEATURES, extract_passage_features
from liftline.llm.words import rebatch_by_bytes, slice_by_bytes

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_PASSAGES = 100_000

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


class QualityNetwork(NamedTuple):
    """Network weights. Methods take bags as a passage feature matrix plus bag offsets."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, rng: np.random.Generator, num_features: int = NUM_FEATURES
    ) -> QualityNetwork:
        """Initialize random weights with a zero output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(num_features, _ENCODING_SIZE),
            encoder_bias=np.zeros(_ENCODING_SIZE),
            content=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            gate=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            attention=init_weights(_ATTENTION_SIZE),
            output=np.zeros(_ENCODING_SIZE),
            output_bias=np.zeros(1),
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _Activations:
        """Return each bag's score and the activations needed for backpropagation."""
        bag_indices = offsets_to_row_indices(offsets)
        starts = offsets[:-1]
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        weights = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
        )
        weights /= np.add.reduceat(weights, starts)[bag_indices]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        return _Activations(
            encoded,
            content,
            gate,
            weights,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> QualityNetwork:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        bag_indices = offsets_to_row_indices(offsets)
        encoded, content, gate, weights, pooled, scores = self.forward(
            features, offsets
        )
        d_logits = (scores - labels) / len(labels)
        d_attn_logits = (
            weights
            * d_logits[bag_indices]
            * ((encoded - pooled[bag_indices]) @ self.output)
        )
        d_product = np.outer(d_attn_logits, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = np.outer(weights * d_logits[bag_indices], self.output)
        d_encoded += d_content @ self.content.T + d_gate @ self.gate.T
        d_preactivation = d_encoded * (1 - encoded**2)
        return QualityNetwork(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_attn_logits @ (content * gate),
            output=d_logits @ pooled,
            output_bias=d_logits.sum(keepdims=True),
        )


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = 1000,
) -> QualityNetwork:
    """Train the network on ``labels.quality``, sampling whole documents up to the row and passage limits.

    Sampling and feature extraction run in Spark; fitting takes seconds on a single core. Features
    come from the text only. If there are no usable labels, the network scores every text 0.5.
    """
    sample_df = sample_labelled_documents(documents, labels, max_training_rows)
    with storage.temporary_folder(documents.sparkSession, "bags") as temp_dir:
        bags_df = sample_df.mapInArrow(
            _build_feature_bags,
            "draw long, good boolean, passages long, features binary",
        )
        bags_df = storage.stored(
            bags_df.filter(col("passages") <= max_training_passages), temp_dir
        )
        running_total = F.sum("passages").over(Window.orderBy("draw")).alias("so_far")
        totals_df = (
            bags_df.select("draw", "passages")
            .orderBy("draw")
            .limit(max_training_rows)
            .select("draw", running_total)
        )
        train_table = bags_df.join(
            broadcast(totals_df.filter(col("so_far") <= max_training_passages)), "draw"
        ).toArrow()
    values, offsets = from_binary_array(train_table["features"], np.float32)
    order = np.argsort(train_table["draw"].to_numpy())
    return fit(
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        train_table["good"].to_numpy(),
        steps,
        order,
    )


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    bag_indices: np.ndarray,
) -> QualityNetwork:
    """Fit the network on random mini-batches of ``bag_indices``, using Adam with cosine learning rate decay to zero."""
    rng = np.random.default_rng(0)
    network = QualityNetwork.initial(rng, features.shape[1])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(bag_indices) else 0):
        batch = rng.choice(bag_indices, _BAGS_PER_STEP)
        sizes = offsets[batch + 1] - offsets[batch]
        grads = network.gradient(
            features[concat_ranges(offsets[batch], sizes)],
            lengths_to_offsets(sizes),
            labels[batch],
        )
        learning_rate = _LEARNING_RATE * (1 + math.cos(math.pi * step / steps)) / 2
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network


def score(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a document-level ``score`` from 0 (bad) to 1 (good) and per-passage ``attention`` weights.

    Null or empty text is treated as one empty passage. Rows are scored independently, without a shuffle.
    Existing ``score`` and ``attention`` columns are overwritten; other columns pass through. Identical
    passages in a document get equal weights. Empty input returns an empty DataFrame.
    """

    @arrow_udf("score double, attention array<double>")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts):
                features, offsets = extract_passage_features(texts[batch_slice])
                activations = network.forward(features, offsets)
                columns = [
                    activations.scores,
                    to_list_array(activations.weights, offsets),
                ]
                yield pa.StructArray.from_arrays(columns, ["score", "attention"])

    prediction = predict_quality("text")
    return documents.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def _build_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        features, offsets = extract_passage_features(batch["text"])
        bag_columns = {
            "passages": np.diff(offsets),
            "features": to_binary_array(features.ravel(), offsets * NUM_FEATURES),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "good": batch["good"], **bag_columns}
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
