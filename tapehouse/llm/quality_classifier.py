"""A fastText-style classifier over embeddings of hashed words and character n-grams (Joulin et al., 2017).

Each document is represented by the mean of its feature embeddings and classified by a softmax layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.averaging import train_and_average_weights
from tapehouse.llm.batches import Columns, annotate, small_batches
from tapehouse.llm.sampling import sample_labelled_documents
from tapehouse.llm.words import NgramBags, NgramHashing, SparseVector

_NUM_CLASSES = 2


@dataclass(frozen=True)
class EmbeddingTrainingConfig:
    """Hyperparameters for training the classifier on at most ``max_rows`` labelled documents.

    Tasks of about ``rows_per_task`` documents run stochastic gradient descent in parallel for ``passes`` epochs.
    After each epoch, their weights are averaged and the learning rate decays. Small samples are repeated so that
    each epoch makes at least ``min_steps`` updates.
    """

    hashing: NgramHashing = NgramHashing(
        shortest=1, longest=3, bits=18, mark_repeats=True
    )
    dimensions: int = 10
    max_rows: int = 20_000
    rows_per_task: int = 3_500
    passes: int = 3
    min_steps: int = 2_500
    rate: float = 0.2


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, followed by mean pooling and a softmax layer."""

    hashing: NgramHashing
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def over(cls, weights: np.ndarray, config: EmbeddingTrainingConfig) -> QualityModel:
        """Create a model whose parameters are views into the flat ``weights`` array."""
        embeddings, output, bias = np.split(
            weights, [config.hashing.buckets * config.dimensions, -_NUM_CLASSES]
        )
        return cls(
            config.hashing,
            embeddings.reshape(-1, config.dimensions),
            output.reshape(-1, _NUM_CLASSES),
            bias,
        )

    def learn(self, features: SparseVector, label: int, rate: float) -> None:
        """Take one gradient step on a single document's cross-entropy loss."""
        buckets, feature_weights = features
        vectors = self.embeddings.take(buckets, axis=0)
        mean = feature_weights @ vectors
        logits = mean @ self.output + self.bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1

        # Mean pooling shrinks the update for longer documents. Rescale so the step is independent of length.
        update_scale = feature_weights / max(
            feature_weights @ feature_weights, np.float32(1e-12)
        )
        self.embeddings[buckets] = vectors - np.outer(
            update_scale, rate * (self.output @ error)
        )
        self.output[:] -= np.outer(mean, error) * (rate / (1 + mean @ mean))
        self.bias[:] -= rate * error

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the softmax probability of class 1. Projecting before pooling is equivalent and faster."""
        bucket_scores = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        log_odds = NgramBags(texts, self.hashing).dot(bucket_scores) + (
            self.bias[1] - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: EmbeddingTrainingConfig = EmbeddingTrainingConfig(),
) -> QualityModel:
    """Train the classifier on the full text of the documents that have a ``label`` of 0 or 1 in ``labels``.

    See :func:`~tapehouse.llm.sampling.sample_labelled_documents` for how nulls, duplicates and conflicts are handled.
    If there are no labelled documents, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, config.max_rows)
    sample_size = max(sample.count(), 1)
    n_tasks = math.ceil(sample_size / config.rows_per_task)
    n_repeats = math.ceil(config.min_steps * n_tasks / sample_size)

    weights = np.zeros(
        (config.hashing.buckets + _NUM_CLASSES) * config.dimensions + _NUM_CLASSES,
        np.float32,
    )
    output = QualityModel.over(weights, config).output
    output[:] = np.random.default_rng(0).normal(
        0, config.dimensions**-0.5, output.shape
    )
    for epoch in range(config.passes):
        shuffle_key = F.xxhash64("text", "label", F.lit(epoch))
        shuffled = sample.repartitionById(
            n_tasks, F.pmod(shuffle_key, F.lit(n_tasks)).cast("int")
        ).sortWithinPartitions(shuffle_key)
        weights = _train_pass(
            shuffled,
            weights,
            config,
            config.rate * (1 - epoch / config.passes),
            n_repeats,
        )
    return QualityModel.over(weights, config)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the full text, so identical texts score the same. Text that is null or has no words maps
    to the zero vector and is scored by the softmax bias alone. Every row is scored, including duplicates and rows with
    a null id. Empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten. The model
    is broadcast; its size depends only on the number of buckets and dimensions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> Columns:
        return {"score": broadcast_model.value.probabilities(texts)}

    return annotate(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _train_pass(
    sample: DataFrame,
    weights: np.ndarray,
    config: EmbeddingTrainingConfig,
    rate: float,
    n_repeats: int,
) -> np.ndarray:
    def train_partition(
        local_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> int:
        model = QualityModel.over(local_weights, config)
        rng = np.random.default_rng(0)
        n_docs = 0
        for batch in small_batches(batches):
            features: Sequence[SparseVector] = list(
                NgramBags(batch["text"], config.hashing).vectors()
            )
            labels = batch["label"].to_pylist()
            for _ in range(n_repeats):
                for i in rng.permutation(len(labels)):
                    model.learn(features[i], labels[i], rate)
            n_docs += len(labels)
        return n_docs

    return train_and_average_weights(sample, weights, train_partition)
