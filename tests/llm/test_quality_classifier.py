"""Tests for the quality classifier. Low-quality texts are synthetic and deliberately corrupted."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import plans
from tapehouse.llm.quality_classifier import (
    EmbeddingTrainingConfig,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tapehouse.llm.sampling import sample_labelled_documents
from tapehouse.llm.words import NgramBags, NgramHashing
from tapehouse.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = EmbeddingTrainingConfig(
    NgramHashing(1, 3, bits=14, mark_repeats=True), rows_per_task=100, min_steps=300
)


def page(number: int) -> str:
    """Generate a page's text. Of every five pages, one is all caps and one consists of repeated words."""
    words = generate_text(number, 20 + number % 50).split()
    corrupted_variants = {
        0: [f"{word.upper()}!!" for word in words],
        1: [word for word in words[:4] for _ in range(12)],
    }
    return " ".join(corrupted_variants.get(number % 5, words))


@pytest.fixture(scope="module")
def model(spark):
    labels = create_literal_df(
        spark, [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(300)], LABELS_SCHEMA
    )
    with simulate_cluster(spark):
        return train_quality_model(
            make_documents(spark, map(page, range(300))), labels, SMALL_TRAINING_CONFIG
        )


def test_extracts_one_feature_per_word_and_character_ngram():
    bags = NgramBags(pa.array(["éa éa 🙂", "", "aé"]), NgramHashing(2, 3, bits=30))
    text_vector, empty_vector, reversed_word_vector = bags.vectors()
    assert sorted(text_vector[1] * 16) == [1] * 4 + [2] * 6
    assert len(empty_vector[0]) == 0 and not set(text_vector[0]) & set(
        reversed_word_vector[0]
    )


def test_scores_match_softmax_of_mean_embedding_logits(model):
    texts = pa.array([page(1001), page(1002), "", "é"])
    features = NgramBags(texts, model.hashing).vectors()
    mean_embeddings = np.array(
        [weights @ model.embeddings[buckets] for buckets, weights in features]
    )
    exp_logits = np.exp(mean_embeddings @ model.output + model.bias)
    np.testing.assert_allclose(
        model.probabilities(texts), exp_logits[:, 1] / exp_logits.sum(axis=1), atol=1e-5
    )


def test_classifies_unseen_texts_after_distributed_training(spark, model):
    predicted = collect_by_id(
        score_quality(make_documents(spark, map(page, range(1000, 1100))), model),
        "predicted",
    )
    assert predicted == {doc_id: int(doc_id % 5 > 1) for doc_id in range(100)}


def test_scoring_does_not_truncate_long_texts(model: QualityModel):
    clean_text = generate_text("long", 20_000)
    clean_score, spam_score = model.probabilities(
        pa.array([clean_text, clean_text + " SPAM!!" * 80_000])
    )
    assert clean_score > 0.9 and spam_score < 0.1


def test_scores_all_edge_case_rows(spark, model):
    rows = score_quality(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert score_quality(make_documents(spark, []), model).count() == 0


def test_training_handles_edge_case_rows_and_empty_labels(spark):
    single_pass_config = replace(SMALL_TRAINING_CONFIG, passes=1, min_steps=3)
    trained_model = train_quality_model(
        make_edge_case_documents(spark),
        create_literal_df(spark, [(1, 0), (4, 0), (6, 1)], LABELS_SCHEMA),
        single_pass_config,
    )
    assert np.isfinite(trained_model.embeddings).all()
    untrained_model = train_quality_model(
        make_edge_case_documents(spark),
        create_literal_df(spark, [], LABELS_SCHEMA),
        single_pass_config,
    )
    np.testing.assert_allclose(
        untrained_model.probabilities(pa.array(["", "text"])), 0.5
    )


def test_sampling_is_bounded_deterministic_and_supports_class_balancing(spark):
    docs = make_documents(spark, map(str, range(2000)))
    labels = create_literal_df(
        spark,
        [(n, int(n < 30)) for n in range(2000)] + [(0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    sampled_rows = sorted(sample_labelled_documents(docs, labels, 100).collect())
    assert len(sampled_rows) == 100 and sampled_rows == sorted(
        sample_labelled_documents(docs.repartition(3), labels, 100).collect()
    )
    assert dict(
        sample_labelled_documents(docs, labels, 100, balanced=True)
        .groupBy("label")
        .count()
        .collect()
    ) == {0: 50, 1: 30}


def test_classifies_held_out_sample_documents(spark, sample):
    labels = plans.read_table(spark, sample, "labels")
    scored_df = (
        plans.quality_scores(spark, sample).where("held_out").join(labels, "doc_id")
    )
    assert np.mean([row.quality == row.predicted for row in scored_df.collect()]) > 0.97
    assert (
        plans.read_training_labels(spark, sample, "quality")
        .join(scored_df, "doc_id")
        .isEmpty()
    )
