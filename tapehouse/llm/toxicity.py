"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so it works for any language. Training documents are featurized with
out-of-fold lexicons, and the calibration is fitted on out-of-fold margins. This prevents target leakage: the trees
would otherwise overfit to terms, and the calibration to margins, that look toxic only due to a document's own label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import Columns, annotate, map_batches, small_batches
from tapehouse.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    Calibration,
    fit_isotonic,
    fit_trees,
)
from tapehouse.llm.sampling import sample_labelled_documents
from tapehouse.llm.toxicity_features import (
    Lexicon,
    extract_lexicon_terms,
    extract_toxicity_features,
    deobfuscate,
)
from tapehouse.llm.words import TokenizedBatch

_PRIOR_DOCUMENTS = 2.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training the model on at most ``max_rows`` labelled documents.

    A term enters the lexicon if it occurs in at least ``min_documents`` toxic documents and raises the log odds of
    toxicity by at least ``min_weight``. All such terms are kept; lexicon size is bounded only by the sample.
    """

    max_rows: int = 20_000
    folds: int = 5
    min_documents: int = 3
    min_weight: float = 2.0
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, the boosted trees, and the calibration that maps their margins to probabilities."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(_build_feature_matrix(texts, self.lexicon))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the model on the full text of the documents that have a ``label`` of 0 or 1 in ``labels``.

    Term counting and feature extraction run on the executors; only the sample's feature rows are collected. See
    :func:`~tapehouse.llm.sampling.sample_labelled_documents` for how nulls, duplicates and conflicts are handled.
    With no toxic examples, the model scores every text 0.
    """
    text_hash = F.xxhash64("text")
    sample = sample_labelled_documents(docs, labels, config.max_rows)
    sample = sample.withColumns(
        {"fold": F.pmod(text_hash, F.lit(config.folds)), "text_hash": text_hash}
    )
    *fold_lexicons, lexicon = _learn_lexicons(sample, config)
    features, targets, folds = _featurize_sample(sample, fold_lexicons)

    margins = np.zeros(len(targets))
    for holdout in (folds == fold for fold in np.unique(folds)):
        margins[holdout] = fit_trees(
            features[~holdout], targets[~holdout], config.boosting
        ).margins(features[holdout])
    return ToxicityModel(
        lexicon,
        fit_trees(features, targets, config.boosting),
        fit_isotonic(margins, targets),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of toxicity, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the full text, so identical texts score the same. Null or blank texts are scored with
    all-zero features. Features include raw counts and top term weights, so an insult is not diluted in a long text.
    Every row is scored, including duplicates and rows with a null id. Empty input returns an empty DataFrame. Existing
    columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> Columns:
        return {"score": broadcast_model.value.probabilities(texts)}

    return annotate(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _build_feature_matrix(texts: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_toxicity_features(texts, lexicon).values()))


def _count_terms(sample: DataFrame, n_folds: int) -> DataFrame:
    """Return the document frequency of each ``term`` by fold and label, in columns ``n_<2 * fold + label>``."""
    count_columns = [f"n_{i}" for i in range(2 * n_folds)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in small_batches(batches):
            words = TokenizedBatch(batch["text"])
            column_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for terms in map(
                pc.dictionary_encode,
                extract_lexicon_terms(deobfuscate(words.vocabulary)[0]),
            ):
                term_codes = (
                    terms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.index]
                )
                term_doc_keys = np.sort(
                    (term_codes * len(batch) + words.owner)[term_codes >= 0]
                )
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(batch)
                )
                n_terms = len(terms.dictionary)
                counts = np.bincount(
                    column_idx[doc_idx] * n_terms + term_idx,
                    minlength=len(count_columns) * n_terms,
                ).reshape(len(count_columns), n_terms)
                yield {
                    "term": terms.dictionary,
                    **dict(zip(count_columns, counts, strict=True)),
                }

    partial_counts = map_batches(
        sample,
        count_partition,
        ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _learn_lexicons(sample: DataFrame, config: ToxicityTrainingConfig) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from the full sample."""
    n_docs, n_toxic_docs = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    toxic_rate = (n_toxic_docs + 1) / (n_docs + 2)

    def compute_out_of_fold_weight(holdout_fold: int) -> Column:
        train_folds = [fold for fold in range(config.folds) if fold != holdout_fold]
        n_clean, n_toxic = (
            sum(F.col(f"n_{2 * fold + label}") for fold in train_folds)
            for label in (0, 1)
        )
        weight = F.log(
            (n_toxic / toxic_rate + _PRIOR_DOCUMENTS)
            / (n_clean / (1 - toxic_rate) + _PRIOR_DOCUMENTS)
        )
        return F.when(
            (n_toxic >= config.min_documents) & (weight >= config.min_weight), weight
        ).otherwise(0.0)

    weights = F.array(*map(compute_out_of_fold_weight, range(config.folds + 1)))
    weighted_terms = _count_terms(sample, config.folds).select(
        "term", weights.alias("weights")
    )
    lexicon_rows = sorted(weighted_terms.where(F.array_max("weights") > 0).collect())
    terms = pa.array([row.term for row in lexicon_rows], pa.string())
    return [
        Lexicon(terms, fold_weights)
        for fold_weights in np.reshape(
            [row.weights for row in lexicon_rows], (-1, config.folds + 1)
        ).T
    ]


def _featurize_sample(
    sample: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's feature matrix, labels and folds, sorted deterministically by text hash and label."""
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(lexicons)

    def featurize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in small_batches(batches):
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                yield extract_toxicity_features(fold_batch["text"], lexicon) | {
                    name: fold_batch[name] for name in fold_batch.column_names
                }

    feature_names = list(
        extract_toxicity_features(pa.array([], pa.string()), lexicons[0])
    )
    schema = ", ".join(
        [
            "label int, fold long, text_hash long",
            *(f"{name} double" for name in feature_names),
        ]
    )
    table = map_batches(sample, featurize_partition, schema).toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    return (
        np.column_stack([table[name] for name in feature_names]),
        table["label"].to_numpy(),
        table["fold"].to_numpy(),
    )
