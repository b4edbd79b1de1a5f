from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tapehouse.llm.token_counts import (
    GROUP_COLUMNS,
    MEASURES,
    TokenLedger,
    count_tokens,
)
from tapehouse.session import create_literal_df
from tapehouse.sources import files
from tests.builders import collect_sorted, capture_read_paths
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    make_documents,
    make_edge_case_documents,
)

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def collect_totals(totals_df) -> dict:
    return {row[:3]: row[3:] for row in totals_df.collect()}


def test_totals_match_recount_after_inserts_updates_and_deletes(spark, ledger):
    initial_rows = [
        (1, "a", "en", "v1", 10, 40),
        (1, "a", "en", "v2", 8, 40),
        (2, "a", "en", "v1", 5, 20),
    ]
    initial_rows += [
        (2, "a", "en", "v2", 4, 20),
        (3, "b", None, "v1", 7, 30),
        (None, "c", "en", "v1", 1, 1),
    ]
    upsert_rows = [
        (2, "a", "de", "v1", 6, 22),
        (3, "b", None, "v2", 9, 30),
        (4, "a", "de", "v1", 1, 2),
    ]
    with simulate_cluster(spark):
        assert ledger.commit(
            "first", create_literal_df(spark, initial_rows, COUNTS_SCHEMA)
        )
        deletes_df = create_literal_df(
            spark, [(1,), (1,), (3,), (99,), (None,)], "doc_id long"
        )
        assert ledger.commit(
            "second / any name",
            create_literal_df(spark, upsert_rows, COUNTS_SCHEMA),
            deletes_df,
        )
        assert ledger.commit("third", deleted=deletes_df.where("doc_id = 1"))

    expected = {
        ("a", "de", "v1"): (2, 7, 24),
        ("a", "en", "v2"): (1, 4, 20),
        ("b", None, "v2"): (1, 9, 30),
    }
    assert collect_totals(ledger.totals()) == expected
    assert collect_totals(ledger.totals(as_of="first"))["a", "en", "v1"] == (2, 15, 60)
    journal_totals = collect_totals(
        ledger.journal().groupBy(*GROUP_COLUMNS).sum(*MEASURES)
    )
    assert {
        group: sums for group, sums in journal_totals.items() if any(sums)
    } == expected
    with pytest.raises(KeyError):
        ledger.totals(as_of="unknown")


def test_small_batch_reads_only_affected_buckets(spark, ledger):
    counts_df = create_literal_df(
        spark, [(doc_id, "a", "en", "v1", 1, 1) for doc_id in range(500)], COUNTS_SCHEMA
    )
    ledger.commit("first", counts_df)
    with capture_read_paths() as paths:
        ledger.commit("second", deleted=counts_df.where("doc_id = 7"))
    assert (
        len([path for path in paths if "/000000000000-" in path and "/deltas" in path])
        == 1
    )
    assert collect_totals(ledger.totals()) == {("a", "en", "v1"): (499, 499, 499)}


def test_batch_is_applied_exactly_once_after_replay_or_partial_failure(
    spark, ledger, monkeypatch
):
    delta_rows = [(1, "a", "en", "v1", 10, None, 1), (1, "a", "en", "v1", -3, None, 0)]
    deltas_df = create_literal_df(spark, delta_rows, f"{COUNTS_SCHEMA}, n_docs long")

    def fail_marker_write(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "make_marker", fail_marker_write)
        ledger.commit_deltas("night", deltas_df)
    assert ledger.totals().isEmpty() and ledger.journal().isEmpty()

    assert [
        ledger.commit_deltas("night", deltas_df),
        ledger.commit_deltas("night", deltas_df),
    ] == [True, False]
    assert not TokenLedger(spark, ledger.folder).commit("night", deltas_df)
    assert collect_totals(ledger.totals()) == {("a", "en", "v1"): (1, 7, 0)}


def test_counts_all_edge_case_rows_and_empty_batch_leaves_totals_unchanged(
    spark, ledger, vocabulary, tokenizer
):
    expected = defaultdict(int)
    for _, text, lang, source in EDGE_CASE_ROWS:
        text_or_empty = text or ""
        expected[source, lang, vocabulary.version] += np.r_[
            1, len(tokenizer.encode(text_or_empty)), len(text_or_empty.encode())
        ]
    ledger.commit("odd", count_tokens(make_edge_case_documents(spark), vocabulary))
    ledger.commit("empty", count_tokens(make_documents(spark, []), vocabulary))
    assert collect_totals(ledger.totals()) == {
        group: tuple(sums) for group, sums in expected.items()
    }


def test_compaction_keeps_one_row_per_document_and_preserves_totals(
    spark, ledger, monkeypatch
):
    def make_counts(*doc_token_counts: tuple):
        return create_literal_df(
            spark,
            [
                (doc_id, "a", None, "v1", n_tokens, 1)
                for doc_id, n_tokens in doc_token_counts
            ],
            COUNTS_SCHEMA,
        )

    ledger.compact()
    ledger.commit("first", make_counts((1, 10), (2, 20), (None, 30)))
    ledger.commit("second", make_counts((1, 11)), deleted=make_counts((2, 0)))
    with monkeypatch.context() as patch:
        patch.setattr(files, "make_marker", lambda *_: None)
        ledger.compact()
    assert ledger.journal().count() == 5

    ledger.compact()
    compacted_files = set(ledger.journal().inputFiles())
    ledger.compact()
    assert set(ledger.journal().inputFiles()) == compacted_files
    assert collect_sorted(ledger.journal(), "doc_id", "n_docs", "n_tokens") == [
        (None, 1, 30),
        (1, 1, 11),
    ]

    with capture_read_paths() as paths:
        ledger.commit("third", make_counts((1, 12)), deleted=make_counts((None, 0)))
    assert not [path for path in paths if "/000000000000-" in path]
    assert collect_totals(ledger.totals()) == {("a", None, "v1"): (1, 12, 1)}
    assert collect_totals(ledger.totals(as_of="first")) == {
        ("a", None, "v1"): (3, 60, 3)
    }
    assert not ledger.commit("first", make_counts((5, 50)))
