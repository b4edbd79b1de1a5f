"""Tests for train/holdout splits. Held-out rows are deliberately corrupted to check for leakage into training."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapehouse.llm import plans
from tests.llm.corpora import collect_by_id, generate_text


def compute_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_corrupted_copy(source_dir, target_dir, is_held_out, get_overrides) -> str:
    for name in ("documents", "labels"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            row | get_overrides(row) if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "plan", [plans.toxicity_scores, plans.quality_scores, plans.document_languages]
)
def test_classifier_holds_out_one_of_five_folds_without_label_leakage(
    spark, small, tmp_path, plan
):
    def is_held_out(doc_id: int) -> bool:
        return compute_fold(doc_id, 5) == 0

    def corrupt_labels(row: dict) -> dict:
        return {
            "lang": "xx",
            "toxic": 1 - row.get("toxic", 0),
            "quality": 1 - row.get("quality", 0),
        }

    scores = collect_by_id(plan(spark, small), "held_out", "score")
    assert all(
        held_out == is_held_out(doc_id) for doc_id, (held_out, _) in scores.items()
    )
    assert (
        collect_by_id(
            plan(
                spark,
                write_corrupted_copy(small, tmp_path, is_held_out, corrupt_labels),
            ),
            "held_out",
            "score",
        )
        == scores
    )


def test_language_model_holds_out_one_of_seven_folds_and_baseline_matches_reference(
    spark, small, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return compute_fold(doc_id, 7) == 2

    texts = collect_by_id(plans.read_table(spark, small, "documents"), "text")
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    rows = plans.language_model_scores(spark, small).collect()
    total = train_counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        baseline_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        assert row[1:6] == (
            is_held_out(row.doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(baseline_score),
        )

    corrupted_dir = write_corrupted_copy(
        small, tmp_path, is_held_out, lambda row: {"text": generate_text(row["doc_id"])}
    )
    train_scores_df = plans.language_model_scores(spark, corrupted_dir).where(
        "NOT held_out"
    )
    assert collect_by_id(train_scores_df, "score") == pytest.approx(
        {row.doc_id: row.score for row in rows if not row.held_out}
    )
