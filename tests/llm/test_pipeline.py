"""Pipeline tests on a synthetic corpus with one injected test case per stage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tapehouse.session import create_literal_df, materialize_to_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

CLEAN, SHOUTING = range(60), range(60, 80)
TOO_SHORT, COPY, NEAR_COPY, LEAK = range(80, 84)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [f"Accept all cookies\n{generate_text(doc_id, 300)}" for doc_id in CLEAN]
    texts += [generate_text(doc_id).upper().replace(" ", "!! ") for doc_id in SHOUTING]
    texts += [
        "too short",
        texts[0],
        f"{generate_text(1, 300)} ta",
        f"{generate_text('host')} {generate_text('question', 12)}",
    ]
    tables = {
        "documents": make_documents(spark, texts),
        "labels": create_literal_df(
            spark, [(n, int(n in CLEAN)) for n in range(80)], "doc_id long, quality int"
        ),
        "benchmark": create_literal_df(
            spark, [(0, generate_text("question", 12))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_packs_only_clean_documents_with_boilerplate_removed(spark, folder, tokenizer):
    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(generate_text(doc_id, 300)).ids, 1]
        for doc_id in CLEAN
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.strip_boilerplate, [1, 2, 3, 4]),
        (corpus_pipeline.keep_one_of_each_group, [2, 3, 6, 6]),
        (corpus_pipeline.drop_contaminated, []),
    ],
)
def test_rule_based_stage_drops_only_expected_edge_case_rows(
    spark, folder, stage, dropped
):
    docs = materialize_to_table(make_edge_case_documents(spark), "test")
    retained_rows = Counter(stage(spark, docs, folder).collect())
    assert (
        sorted(
            row.doc_id for row in (Counter(docs.collect()) - retained_rows).elements()
        )
        == dropped
    )


def test_packing_preserves_token_counts_of_edge_case_rows(spark, folder, tokenizer):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, materialize_to_table(make_edge_case_documents(spark), "test"), folder
    )
    expected = Counter()
    for doc_id, text, _, _ in EDGE_CASE_ROWS:
        expected[doc_id] += len(tokenizer.encode(text or "")) + 1
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, folder, stage
):
    docs = materialize_to_table(make_edge_case_documents(spark), "test")
    filtered_df = stage(spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert set(rows) <= set(docs.collect()) and {5, None} <= {
        row.doc_id for row in rows
    }


def test_all_stages_handle_empty_input(spark, folder):
    df = make_documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        df = materialize_to_table(stage(spark, df, folder), name)
    assert df.isEmpty()
