"""Tests for toxicity scoring. All abusive text here is synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import plans
from tapehouse.llm.boosting import fit_isotonic, fit_trees
from tapehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tapehouse.llm.toxicity_features import (
    Lexicon,
    extract_toxicity_features,
    deobfuscate,
)
from tapehouse.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_comment(number: int) -> str:
    """Generate a comment. Every fifth one contains two toxic words that share a synthetic stem."""
    toxic_words = (
        f"Zorgh{SYLLABLES[number % 16]} zorgh{SYLLABLES[number % 7]}"
        if number % 5 == 0
        else ""
    )
    return f"{generate_text(number, 5 + number % 90)} {toxic_words} {generate_text(-number, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_literal_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    return train_toxicity_model(
        make_documents(spark, map(make_comment, range(300))), labels_df
    )


def test_deobfuscate_normalizes_and_flags_obfuscated_words():
    normalized, is_obfuscated = deobfuscate(
        pa.array(["1d.i.0t", "IDIOOOOT!!", "$cum", "good,", "you're", "2024", "Éa"])
    )
    assert normalized.to_pylist() == [
        "idiot",
        "idiot",
        "scum",
        "good",
        "youre",
        "",
        "éa",
    ]
    assert is_obfuscated.tolist() == [True, True, True, False, False, False, False]


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["zorgh*", "meh"]), np.array([4.0, 2.0]))
    features = extract_toxicity_features(
        pa.array(["meh ZORGHA l0ser! ok you", "idiot is a word", ""]), lexicon
    )
    expected = {
        "insults": [1, 1, 0],
        "strong_terms_density": [0.4, 0.25, 0],
        "weight": [6, 0, 0],
        "heaviest_1": [4, 0, 0],
        "heaviest_2": [2, 0, 0],
        "capitals_rate": [0.2, 0, 0],
        "exclamations_rate": [0.2, 0, 0],
        "disguised_terms_rate": [0.2, 0, 0],
        "addressed_terms": [2, 0, 0],
        "address_closeness": [0.5, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000])
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_calibration_matches_isotonic_least_squares_fit():
    rng = np.random.default_rng(1)
    margins = rng.integers(15, size=80).astype(float)
    labels = (rng.random(80) < margins / 15).astype(int)
    levels = np.unique(margins)

    def mean_label_between(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label_between(a, b) for b in levels[levels >= x])
            for a in levels[levels <= x]
        )
        for x in levels
    ]
    np.testing.assert_allclose(fit_isotonic(margins, labels)(levels), expected)


def test_model_generalizes_to_unseen_texts_and_stem_variants(spark, model):
    texts = [
        *map(make_comment, range(1000, 1100)),
        f"{generate_text('long', 50_000)} z0rghixx zorghyy",
    ]
    predicted = collect_by_id(
        score_toxicity(make_documents(spark, texts), model), "predicted"
    )
    assert predicted == {doc_id: int(doc_id % 5 == 0) for doc_id in range(101)}


def test_scoring_handles_edge_case_rows_and_empty_input(spark, model):
    rows = score_toxicity(make_edge_case_documents(spark), model).collect()
    assert [(0 <= row.score < 0.5, row.predicted) for row in rows] == [(True, 0)] * len(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (6, 0), (6, None), (None, 1), (99, 1)]]
)
def test_model_trained_without_positive_examples_predicts_zero(spark, labels):
    trained_model = train_toxicity_model(
        make_edge_case_documents(spark), create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert trained_model.probabilities(pa.array(["", "you idiot"])).tolist() == [0, 0]


def test_held_out_sample_meets_false_positive_rate_and_recall_thresholds(spark, sample):
    labels_df = plans.read_table(spark, sample, "labels")
    scored_df = (
        plans.toxicity_scores(spark, sample).where("held_out").join(labels_df, "doc_id")
    )
    outcomes = np.array(scored_df.select("toxic", "predicted").collect())
    assert (
        outcomes[outcomes[:, 0] == 0, 1].mean() < 0.03
        and outcomes[outcomes[:, 0] == 1, 1].mean() > 0.6
    )
