"""Tests for compacting small change log loads. All news stories and financial statements are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse import MarketData, sync_news
from tapehouse.jobs import upkeep
from tapehouse.jobs.financials import load_mirror, stock_cursors
from tapehouse.jobs.upkeep import select_loads_to_merge, merge_small_loads
from tapehouse.operators.news import observe, upsert_news
from tapehouse.streaming.landing import Landing
from tapehouse.streaming.news import stream_news
from tests.builders import (
    get_data_file_mtimes,
    crash_on_commit,
    make_fetched_news,
    make_df,
    collect_sorted,
    capture_read_paths,
)
from tests.test_financials import (
    INCOME,
    apply_sequentially,
    make_random_history,
    make_responses_df,
)
from tests.test_streaming import run_and_replay_batch


@pytest.fixture
def eager_merges(monkeypatch) -> None:
    monkeypatch.setattr(upkeep, "MIN_LOADS_PER_MERGE", 2)


def append_names(store, *names: str) -> None:
    for name in names:
        store.append_load("income_extras", make_df("name", [(name,)]))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 10**9), min_size=1, max_size=200),
    st.integers(2, 12),
)
def test_load_count_and_write_amplification_stay_logarithmic(row_counts, min_loads):
    sizes, rewrites = {}, Counter()
    for i, n_rows in enumerate(row_counts):
        sizes[f"load {i}"] = n_rows
        if loads_to_merge := select_loads_to_merge(sizes, min_loads):
            sizes[f"merge {i}"] = sum(map(sizes.pop, loads_to_merge))
            rewrites[f"merge {i}"] = 1 + max(rewrites[load] for load in loads_to_merge)
        log2_total_rows = math.log2(sum(sizes.values()))
        assert len(sizes) <= min_loads + log2_total_rows
        assert max(rewrites[load] for load in sizes) <= log2_total_rows
    assert sum(sizes.values()) == sum(row_counts)


def test_large_load_is_not_merged_until_smaller_loads_total_its_size():
    assert (
        select_loads_to_merge({}, 3) == select_loads_to_merge({"a": 1, "b": 1}, 3) == []
    )
    assert select_loads_to_merge({"history": 7, "a": 2, "b": 2, "c": 2}, 3) == [
        "a",
        "b",
        "c",
    ]
    assert select_loads_to_merge({"history": 6, "a": 2, "b": 2, "c": 2}, 3) == [
        "a",
        "b",
        "c",
        "history",
    ]


def test_merge_skips_read_and_commit_below_min_loads(store):
    append_names(store, "a", "b")
    commit_before = store.last_commit("income")
    with capture_read_paths() as paths:
        merge_small_loads(store, "income")
        merge_small_loads(store, "news_items")
    assert (paths, store.last_commit("income")) == ([], commit_before)


@pytest.mark.parametrize("torn", [False, True])
def test_crash_on_merge_commit_does_not_lose_or_duplicate_rows(
    store, eager_merges, torn
):
    append_names(store, "a", "a", "b")
    with crash_on_commit(torn):
        merge_small_loads(store, "income")
    assert collect_sorted(store.scan("income_extras")) == ["a", "a", "b"]
    merge_small_loads(store, "income")
    assert collect_sorted(store.scan("income_extras")) == ["a", "a", "b"]
    assert list(store.load_sizes("income_extras").values()) == [3]


def test_merge_warns_about_uncommitted_rows(store, eager_merges, caplog):
    append_names(store, "a", "b")
    data_file = min(get_data_file_mtimes(store.location("income_extras")))
    data_file.with_name("stray.parquet").write_bytes(data_file.read_bytes())
    merge_small_loads(store, "income")
    assert "held 3 rows, but 2 were committed" in caplog.text


def test_only_committed_loads_can_be_merged(store):
    for loads in ([], ["000001-deadbeef"]):
        with pytest.raises(ValueError, match="committed"):
            store.merge_loads("income_extras", loads)


def test_news_sync_merges_small_loads_without_rewriting_history(store, eager_merges):
    history = [{"title": f"older ETF story {i}", "content": "A"} for i in range(20)]
    stories = make_fetched_news(
        [
            *history,
            {**history[0], "content": "B"},
            {"title": "a new etf"},
            {**history[0], "content": "C"},
        ]
    )
    sync_news(store, stories.where("seq <= 20"))
    (initial_load,) = store.load_sizes("news_items")
    for last_seq in (21, 22, 23):
        sync_news(store, stories.where(f"seq <= {last_seq}"))

    sizes = store.load_sizes("news_items")
    expected_items = upsert_news(None, observe(stories))
    assert initial_load in sizes and len(sizes) == 3
    assert collect_sorted(
        store.read("news_items"), *expected_items.columns
    ) == collect_sorted(expected_items)
    assert MarketData(store).news("20240130", "20240130", keyword="etf").count() == 21


def test_stream_merges_batches_and_replay_stays_idempotent(
    store, eager_merges, tmp_path
):
    landing = Landing(str(tmp_path / "landed"), str(tmp_path / "checkpoint"))
    stories = make_fetched_news(
        {"title": title} for title in ("etf 1", "etf 2", "etf 3")
    )
    for seq in (1, 2, 3):
        landing.drop(stories.where(f"seq = {seq}"))
        run_and_replay_batch(stream_news, store, landing)
    assert sorted(store.load_sizes("title_postings").values()) == [3, 6]
    assert collect_sorted(
        MarketData(store).news("20240130", "20240130", keyword="etf"), "title"
    ) == collect_sorted(stories, "title")


def test_mirror_with_incremental_merges_matches_sequentially_applied_responses(
    store, eager_merges
):
    history = make_random_history(7)
    for offset in range(0, 1500, 300):
        load_mirror(store, INCOME, make_responses_df(*history[offset : offset + 300]))
    mirror = collect_sorted(store.read("income"), "ts_code", "ann_date", "response_seq")
    assert (
        mirror,
        collect_sorted(stock_cursors(store, "income")),
    ) == apply_sequentially(history[:1500])
    assert len(store.load_sizes("income")) < 5
