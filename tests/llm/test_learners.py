"""Test the classifiers' learning algorithms against brute-force implementations on synthetic data."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.boosting import BoostingConfig, fit_trees
from tapehouse.llm.language_id import LanguageModel
from tapehouse.llm.quality_classifier import EmbeddingTrainingConfig, QualityModel
from tapehouse.llm.words import NgramBags, NgramHashing
from tests.llm.corpora import generate_text


def test_boosted_trees_match_exhaustive_split_search():
    rng = np.random.default_rng(0)
    config = BoostingConfig(trees=3, depth=2)
    features = rng.integers(12, size=(400, 3)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + 4 * features[:, 2] + rng.normal(0, 15, 400)
        > 50
    ).astype(int)
    margins = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))

    def grow_tree(
        node_mask: np.ndarray, depth: int, residuals: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        def compute_leaf_value(mask: np.ndarray) -> float:
            return residuals[mask].sum() / (hessians[mask].sum() + config.ridge)

        if not depth:
            return node_mask * config.rate * compute_leaf_value(node_mask)
        splits = [
            [node_mask & (column <= threshold), node_mask & (column > threshold)]
            for column in features.T
            for threshold in range(12)
        ]
        valid_splits = [
            [node_mask],
            *(
                split
                for split in splits
                if min(map(np.sum, split)) >= config.min_leaf_rows
            ),
        ]
        best_split = max(
            valid_splits,
            key=lambda split: sum(
                compute_leaf_value(mask) * residuals[mask].sum() for mask in split
            ),
        )
        return sum(
            grow_tree(mask, depth - 1, residuals, hessians) for mask in best_split
        )

    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-margins))
        margins += grow_tree(
            np.ones(400, bool), config.depth, labels - probs, probs * (1 - probs)
        )
    np.testing.assert_allclose(
        fit_trees(features, labels, config).margins(features), margins
    )


def test_sgd_step_matches_finite_difference_gradient_for_each_layer():
    config = EmbeddingTrainingConfig(NgramHashing(1, 1, bits=2), dimensions=3)
    initial_weights = np.random.default_rng(1).normal(size=20)
    buckets = np.array([0, 3])
    frequencies = np.array([0.25, 0.75])

    def loss(weights: np.ndarray) -> float:
        model = QualityModel.over(weights, config)
        logits = frequencies @ model.embeddings[buckets] @ model.output + model.bias
        return np.log(np.exp(logits).sum()) - logits[1]

    gradient = np.array(
        [
            (loss(initial_weights + h) - loss(initial_weights - h)) / 2e-6
            for h in np.eye(20) * 1e-6
        ]
    )
    updated_weights = initial_weights.copy()
    QualityModel.over(updated_weights, config).learn(
        (buckets, frequencies), label=1, rate=0.1
    )
    mean_embedding = (
        frequencies @ QualityModel.over(initial_weights, config).embeddings[buckets]
    )
    learning_rates = np.repeat(
        [
            0.1 / (frequencies @ frequencies),
            0.1 / (1 + mean_embedding @ mean_embedding),
            0.1,
        ],
        [12, 6, 2],
    )
    np.testing.assert_allclose(
        initial_weights - updated_weights, learning_rates * gradient, atol=1e-8
    )


@pytest.mark.parametrize("scale", [1, 0])
def test_languages_are_ranked_by_pairwise_votes_then_min_margin_then_name(scale):
    hashing = NgramHashing(1, 2, bits=8)
    family = ("da", "is", "nb", "sv")
    rng = np.random.default_rng(2)
    classifiers = {
        ((positive,), (negative,)): scale * rng.normal(size=256)
        for positive, negative in combinations(family, 2)
    }
    texts = pa.array([generate_text(seed, 2) for seed in range(300)])

    def predict_language(buckets: np.ndarray, feature_values: np.ndarray) -> str:
        margins = {language: [] for language in family}
        for ((positive,), (negative,)), weights in classifiers.items():
            margins[positive].append(weights[buckets] @ feature_values)
            margins[negative].append(-weights[buckets] @ feature_values)
        return min(
            family,
            key=lambda lang: (
                -sum(margin > 0 for margin in margins[lang]),
                -min(margins[lang]),
                lang,
            ),
        )

    expected = [
        predict_language(*features) for features in NgramBags(texts, hashing).vectors()
    ]
    assert (
        LanguageModel(hashing, [family], classifiers).predict(texts)[0].tolist()
        == expected
    )
    assert set(expected) == (set(family) if scale else {"da"})
