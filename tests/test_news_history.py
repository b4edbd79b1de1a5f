"""Tests for the news change log. All stories are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import pytest

from tapehouse import MarketData, sync_news
from tapehouse.jobs.news import compact_news, story_versions
from tapehouse.operators.news import (
    build_fetch_log,
    compute_news_day_status,
    observe,
    upsert_news,
)
from tapehouse.sources.ledger import Ledger
from tests.builders import (
    DEFAULT_FETCHED_AT,
    get_data_file_mtimes,
    crash_on_commit,
    make_fetched_news,
    collect_sorted,
)


def make_fetch(offset_hours: int, title: str = "story", **overrides) -> dict:
    return {
        "fetched_at": DEFAULT_FETCHED_AT + timedelta(hours=offset_hours),
        "title": title,
        **overrides,
    }


def reference_versions(stories: list[dict]) -> list[tuple]:
    states, versions = {}, []
    for fetched_at, rows in groupby(stories, lambda row: row["fetched_at"]):
        previous_states = dict(states)
        for row in rows:
            content, channels = states.get(row["title"], (None, None))
            states[row["title"]] = (
                row["content"] or content,
                row["channels"] or channels,
            )
        versions += [
            (title, fetched_at, *state)
            for title, state in states.items()
            if previous_states.get(title) != state
        ]
    return sorted(versions)


def test_history_items_and_as_of_query_match_replay_across_batches_and_compaction(
    store,
):
    rng = random.Random(5)
    texts = [None, None, "A", "A", "B"]
    stories = [
        make_fetch(
            i // 25,
            f"story {rng.randrange(9)}",
            content=rng.choice(texts),
            channels=rng.choice(texts),
        )
        for i in range(300)
    ]
    fetched_df = make_fetched_news(stories)
    as_of = DEFAULT_FETCHED_AT + timedelta(hours=5)
    for last_seq in (60, 137, 300):
        sync_news(store, fetched_df.where(f"seq <= {last_seq}"))

    expected_items_df = upsert_news(None, observe(fetched_df))
    expected_snapshot_df = upsert_news(None, observe(fetched_df.where("seq <= 150")))
    for _ in range(2):
        assert collect_sorted(
            story_versions(store), "title", "valid_from", "content", "channels"
        ) == reference_versions(stories)
        assert collect_sorted(
            store.read("news_items"), *expected_items_df.columns
        ) == collect_sorted(expected_items_df)
        snapshot_df = MarketData(store).news(
            "20240130", "20240130", fields="title,content,channels", as_of=as_of
        )
        assert collect_sorted(snapshot_df) == collect_sorted(
            expected_snapshot_df, *snapshot_df.columns
        )
        compact_news(store)
    assert len(store.scan("news_items").inputFiles()) == 1


def test_versions_track_kind_and_validity_and_omit_change_reverted_at_same_timestamp(
    store,
):
    stories = [
        make_fetch(0),
        make_fetch(1, content="A"),
        make_fetch(2, channels="x"),
        make_fetch(3, content="B"),
        make_fetch(3, content="A"),
    ]
    fetched_df = make_fetched_news([*stories, make_fetch(4, content="C")])
    sync_news(store, fetched_df.where("seq <= 4"))
    sync_news(store, fetched_df)
    expected_valid_to = [
        *(DEFAULT_FETCHED_AT + timedelta(hours=hour) for hour in (1, 2, 4)),
        None,
    ]
    expected_kinds = ["new", "filled", "retagged", "revised"]
    assert collect_sorted(story_versions(store), "version", "kind", "valid_to") == list(
        zip([1, 2, 3, 4], expected_kinds, expected_valid_to)
    )


def test_load_is_append_only_and_does_not_duplicate_unchanged_text(store):
    fetched_df = make_fetched_news(
        [
            make_fetch(0, "kept", content="A"),
            make_fetch(0),
            make_fetch(1, "kept", content="A"),
            make_fetch(1, content="B"),
        ]
    )
    sync_news(store, fetched_df.where("seq <= 2"))
    mtimes_before = get_data_file_mtimes(store.location("news_items"))
    sync_news(store, fetched_df)
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(store.location("news_items")).items()
    )
    assert collect_sorted(
        store.scan("news_items").where("last_seq > 2"), "title", "content"
    ) == [(None, None), ("story", "B")]


@pytest.mark.parametrize("torn", [False, True])
def test_items_revisions_index_and_cursor_commit_atomically(store, torn):
    def read_state() -> tuple:
        contents = [
            collect_sorted(store.read(table_name), "content")
            for table_name in ("news_items", "news_revisions")
        ]
        return (
            *contents,
            store.read("title_postings").count(),
            Ledger(store).cursor("news_items").last_seq,
        )

    fetched_df = make_fetched_news(
        [
            make_fetch(0, "one", content="A"),
            make_fetch(1, "one", content="B"),
            make_fetch(1, "two", content="C"),
        ]
    )
    sync_news(store, fetched_df.where("seq = 1"))
    with crash_on_commit(torn):
        sync_news(store, fetched_df)
    assert read_state() == (["A"], [], 1, 1)
    sync_news(store, fetched_df)
    assert read_state() == (["B", "C"], ["A"], 2, 3)
    assert story_versions(store).count() == 3


def test_load_updates_only_affected_day_statuses_and_commits_fetch_log_with_items(
    store,
):
    previous_day_window = {
        "win_start": "2024-01-29 00:00:00",
        "win_end": "2024-01-29 23:59:59",
    }
    failed_fetch = make_fetch(0, fetch_id=2, error="timeout", pub_time=None)
    fetched_df = make_fetched_news(
        [
            make_fetch(0, **previous_day_window),
            failed_fetch,
            make_fetch(1, "retried", fetch_id=3, run_id=2),
        ]
    )
    sync_news(store, fetched_df.where("seq <= 2"))
    assert collect_sorted(store.read("news_days"), "day", "done") == [
        ("20240129", True),
        ("20240130", False),
    ]
    mtimes_before = get_data_file_mtimes(f"{store.location('news_days')}/day=20240129")

    with crash_on_commit():
        sync_news(store, fetched_df)
    assert collect_sorted(store.read("news_fetches"), "fetch_id") == [1, 2]
    sync_news(store, fetched_df)
    assert collect_sorted(store.read("news_fetches"), "fetch_id") == [1, 2, 3]
    assert collect_sorted(store.read("news_days")) == collect_sorted(
        compute_news_day_status(build_fetch_log(fetched_df))
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{store.location('news_days')}/day=20240129")
        == mtimes_before
    )
