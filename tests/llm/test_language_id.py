"""Tests for language identification. The languages are synthetic; related ones share most of their syllables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import plans
from tapehouse.llm.language_id import fit_svm, identify_languages, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_from_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

NORTHERN = "sk en det hv lig st".split()
SOUTHERN = "la de mi co ra te".split()
SYLLABLES = {
    "da": [*NORTHERN, "æg"],
    "nb": [*NORTHERN, "øy"],
    "sv": [*NORTHERN, "äck"],
    "es": [*SOUTHERN, "ción"],
    "pt": [*SOUTHERN, "ção"],
    "xx": [*"你好世界中文"],
}


def make_corpus(spark, doc_ids: range):
    languages = [[*SYLLABLES][doc_id % 6] for doc_id in doc_ids]
    return make_documents_from_rows(
        spark,
        [
            (doc_id, generate_text(doc_id, 50, SYLLABLES[lang]), lang, "a")
            for doc_id, lang in zip(doc_ids, languages)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_corpus(spark, range(240)))


def test_svm_maximizes_margin():
    examples = [
        (np.arange(2), np.array(point, np.float32))
        for point in ((1, 0), (0, 2), (5, 1), (1, 9))
    ]
    np.testing.assert_allclose(
        fit_svm(examples, [1, -1, 1, -1], 2, cost=100, epochs=50), [1, -0.5], atol=1e-4
    )


def test_one_vs_one_classifiers_are_trained_only_within_families(model):
    assert model.families == [("da", "nb", "sv"), ("es", "pt"), ("xx",)]
    language_pairs = {
        positive + negative
        for positive, negative in model.machines
        if len(positive + negative) == 2
    }
    assert language_pairs == {("da", "nb"), ("da", "sv"), ("nb", "sv"), ("es", "pt")}


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    rows = identify_languages(make_corpus(spark, range(1000, 1180)), model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {
        (row.doc_id, row.score) for row in rows if row.lang_pred not in SYLLABLES
    } == {(1, 0), (2, 0), (3, 0)}
    assert model.predict(pa.array(["12 ?! 🙂", "好"]))[0].tolist() == ["und", "xx"]
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_training_handles_edge_cases_single_language_and_empty_input(spark):
    texts = pa.array(["word"])
    assert train_language_model(make_edge_case_documents(spark)).families == [("en",)]
    assert train_language_model(make_documents(spark, ["only"], lang="fi")).predict(
        texts
    )[0].tolist() == ["fi"]
    assert train_language_model(make_documents(spark, [])).predict(texts)[
        0
    ].tolist() == ["und"]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    predictions_df = plans.document_languages(spark, sample).join(
        plans.read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions_df.where("held_out").collect()
            ]
        )
        > 0.98
    )
