"""All sources, headlines and stories in these tests are synthetic."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest

from tapehouse import MarketData, sync_news
from tapehouse.jobs.news import archive_folder, rebuild_news
from tapehouse.operators import news
from tapehouse.operators.news_search import (
    search_fetched,
    search_titles,
    find_stock_mentions,
)
from tapehouse.operators.news_windows import split_windows
from tapehouse.sources.archive import archive_raw, read_archive
from tests.builders import (
    make_fetched_news,
    make_df,
    collect_rows,
    collect_sorted,
    crash_before_write,
)


def build_news_items(*stories):
    return news.upsert_news(None, news.observe(make_fetched_news(stories)))


def test_news_id_hashes_feed_source_time_and_title_with_content_fallback():
    def expected_id(key):
        return sha1(f"news|wire|2024-01-30 09:00:00|{key}".encode()).hexdigest()[:16]

    long_text = "快😀" * 150
    items_df = build_news_items(
        {"title": "央行 ETF", "pub_time": "2024-01-30 09:00"},
        {"title": "央行 ETF"},
        {"title": "None", "content": long_text},
        {"title": "", "content": ""},
        {"pub_time": None, "title": "a failed request"},
    )
    assert collect_sorted(items_df, "title", "content", "news_id") == [
        ("", None, expected_id("")),
        ("", long_text, expected_id(long_text[:200])),
        ("央行 ETF", None, expected_id("央行 ETF")),
    ]


def make_random_fetches(seed):
    """Generate skewed rows: about a third belong to one story, and sequence numbers span many blocks."""
    rng, seq, stories = random.Random(seed), 0, []
    for _ in range(600):
        seq += rng.choice([1, 1, 1, 1, 70_000])
        title = rng.choice(
            ["pinned", *(f"story {rng.randrange(80)}" for _ in range(2))]
        )
        stories.append(
            {
                "seq": seq,
                "title": title,
                "content": rng.choice([None, None, "A", "A", "B"]),
            }
        )
    return stories


@pytest.mark.parametrize(("seed", "cut"), [(1, 0), (2, 250)])
def test_change_detection_matches_row_by_row_upsert(seed, cut):
    stories = make_random_fetches(seed)
    content_by_title = {}
    expected_revisions = []
    n_new = 0
    for i, story in enumerate(stories):
        n_new += i >= cut and story["title"] not in content_by_title
        previous_content = content_by_title.setdefault(story["title"], None)
        if (
            i >= cut
            and previous_content
            and story["content"] not in (None, previous_content)
        ):
            expected_revisions.append((story["seq"], previous_content))
        content_by_title[story["title"]] = story["content"] or previous_content

    items_df = build_news_items(*stories[:cut]) if cut else None
    incoming_df = make_fetched_news(stories[cut:])
    observations_df = news.observe(incoming_df)
    changes_df = news.mark_changes(items_df, observations_df)
    assert (
        collect_sorted(
            news.news_revisions(changes_df, items_df, observations_df), "seq", "content"
        )
        == expected_revisions
    )
    assert (
        dict(
            collect_sorted(
                news.upsert_news(items_df, observations_df), "title", "content"
            )
        )
        == content_by_title
    )
    assert collect_sorted(
        news.compute_news_load_stats(changes_df, incoming_df),
        "n_new",
        "n_seen",
        "n_revised",
    ) == [(n_new, len(stories) - cut - n_new, len(expected_revisions))]


def make_revisions():
    return [
        {"seq": seq, "title": "t", "content": text}
        for seq, text in enumerate(["A", None, "B", "A"], 1)
    ]


@pytest.mark.parametrize(
    "stop_at", ["news_items", "news_revisions", "news_fetches", "cursors"]
)
def test_restart_adds_no_duplicate_archive_rows_or_spurious_revisions(store, stop_at):
    sync_news(store, make_fetched_news(make_revisions()[:1]))
    with crash_before_write(stop_at):
        sync_news(store, make_fetched_news(make_revisions()))
    sync_news(store, make_fetched_news(make_revisions()))
    assert sync_news(store, make_fetched_news(make_revisions())).isEmpty()

    assert collect_sorted(store.read("news_revisions"), "seq", "content") == [
        (3, "A"),
        (4, "B"),
    ]
    assert collect_sorted(store.read("news_items"), "content") == ["A"]
    assert collect_sorted(read_archive(store.spark, archive_folder(store)), "seq") == [
        1,
        2,
        3,
        4,
    ]
    assert collect_sorted(store.read("news_days"), "day", "done", "n_rows") == [
        ("20240130", True, 4)
    ]


def test_archive_round_trips_text_and_is_append_only(spark, tmp_path):
    texts = [None, "", "None", ' "quoted"\\\r\n\t ', " 😀\x00"]
    fetched_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    sources = ["", "a/b=%20*{c}[d]", "快报"]
    fetched_df = make_fetched_news(
        [
            {"src": src, "content": text, "fetched_at": fetched_at}
            for src in sources
            for text in texts
        ]
    )
    archive_raw(fetched_df.where("seq <= 7"), str(tmp_path))
    initial_files = {
        path: path.read_bytes() for path in Path(tmp_path).rglob("*.json.gz")
    }
    archive_raw(fetched_df.where("seq > 7"), str(tmp_path))

    columns = ("seq", "src", "fetched_at", "pub_time", "content")
    assert collect_sorted(
        read_archive(spark, str(tmp_path)), *columns
    ) == collect_sorted(fetched_df, *columns)
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    assert (
        sum(gzip.decompress(content).count(b"\n") for content in initial_files.values())
        == 7
    )


def test_rebuild_overwrites_existing_news_tables(store, tmp_path):
    sync_news(
        store,
        make_fetched_news(
            [
                story | {"pub_time": "2020-01-01 00:00:00"}
                for story in make_revisions()[:3]
            ]
        ),
    )
    archive_raw(make_fetched_news(make_revisions()), str(tmp_path / "archive"))
    rebuild_news(store, str(tmp_path / "archive"))
    assert collect_sorted(store.read("news_items"), "pub_day", "content") == [
        ("20240130", "A")
    ]
    assert collect_sorted(store.read("news_revisions"), "content") == ["A", "B"]


def test_news_query_returns_full_days_newest_first(store):
    pub_times = [
        "2024-01-28 23:59:59",
        "2024-01-29 00:00:00",
        "2024-01-3",
        "2024-01-30 23:59:59",
        "2024-01-31 00:00:00",
    ]
    sync_news(
        store,
        make_fetched_news(
            [
                {"pub_time": pub_time, "title": f"Etf {i}"}
                for i, pub_time in enumerate(pub_times)
            ]
        ),
    )
    market = MarketData(store)
    assert (
        collect_rows(market.news("20240129", "20240130"), "datetime")
        == pub_times[3:0:-1]
    )
    assert collect_rows(
        market.news("20240129", "20240130", "wire", "ETF 1", "title")
    ) == ["Etf 1"]
    assert len(market.news("20240129", "20240130").inputFiles()) == 3
    assert market.major_news("20240129", "20240130").isEmpty()


def test_day_is_complete_only_with_error_free_run_started_after_day_end():
    same_day_fetched_at = datetime(2024, 1, 30, 20)
    failed_fetch = {"pub_time": None, "error": "timeout", "fetch_id": 2}
    requests = [
        {"src": "too early", "fetched_at": same_day_fetched_at},
        *(
            {"src": "retried"},
            {"src": "retried", **failed_fetch},
            {"src": "retried", "run_id": 2, "pub_time": None},
        ),
        *({"src": "broken"}, {"src": "broken", **failed_fetch}),
        *[{"src": "full", "api": "major_news"}] * news.ARTICLE_ROW_CAP,
    ]
    status_df = news.compute_news_day_status(
        news.build_fetch_log(make_fetched_news(requests))
    )
    assert collect_sorted(status_df.drop("api", "day")) == [
        ("broken", 1, 1, 0, False, None),
        ("full", 1, 0, 1, True, 400),
        ("retried", 2, 1, 0, True, 0),
        ("too early", 1, 0, 0, False, None),
    ]


def test_only_delays_over_two_days_are_late_arrivals():
    pub_times = ["2024-01-29 18:00:00", "2024-01-29 17:59:59", "2023-02-30 00:00:00"]
    assert collect_sorted(
        news.find_late_arrivals(
            build_news_items(*[{"pub_time": pub_time} for pub_time in pub_times])
        ),
        "delay_seconds",
    ) == [172_801]


def test_stock_mentions_match_brute_force_substring_search():
    rng = random.Random(3)

    def make_random_text(length):
        return "".join(rng.choices("aAb*药😀", k=length))

    titles = [
        (str(i), "wire", "now", make_random_text(rng.randrange(14))) for i in range(150)
    ]
    stock_names = [
        (str(i), make_random_text(rng.randrange(1, 6))) for i in range(150)
    ] + [("unnamed", None)]
    mentions_df = find_stock_mentions(
        make_df("news_id src pub_time title", titles),
        make_df("ts_code name", stock_names),
    )
    expected = [
        (news_id, code)
        for news_id, _, _, title in titles
        for code, name in stock_names
        if name and len(name) >= 3 and name.lower() in title.lower()
    ]
    assert expected
    assert collect_sorted(mentions_df, "news_id", "ts_code") == sorted(expected)


def test_split_windows_matches_recursive_bisection():
    rng = random.Random(4)
    seconds = (
        [0, 86_399]
        + [34_200] * 450
        + [int(rng.triangular(30_000, 60_000)) for _ in range(3000)]
    )

    def bisect_window(low, high, counts):
        n_items = sum(
            count for second, count in counts.items() if low <= second <= high
        )
        if n_items < 400 or high - low <= 60:
            return [(low, high, n_items, n_items >= 400)]
        return bisect_window(low, (low + high) // 2, counts) + bisect_window(
            (low + high) // 2 + 1, high, counts
        )

    pub_times = [
        f"2024-03-10 {s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}" for s in seconds
    ] + ["not a time"]
    windows_df = split_windows(
        make_df(
            "api src pub_time",
            [("major_news", "wire", pub_time) for pub_time in pub_times],
        )
    )
    expected = bisect_window(0, 86_399, Counter(seconds))
    assert [window for window in expected if window[3]]
    assert (
        collect_sorted(windows_df, "start_second", "end_second", "n_items", "saturated")
        == expected
    )


def test_search_before_deduplication_merges_titled_and_untitled_rows_with_same_id():
    titled_first = [
        {"title": "ETF up", "content": "old"},
        {"content": "ETF up", "channels": "funds"},
    ]
    untitled_first = [{"content": "ETF down"}, {"title": "ETF down"}]
    stories = [*titled_first, *untitled_first, {"title": "other", "content": "etf"}]
    matches_df = search_fetched(make_fetched_news(stories), "etf")
    assert collect_sorted(matches_df, "title", "content", "channels") == [
        ("ETF up", "ETF up", "funds")
    ]
    assert collect_sorted(matches_df) == collect_sorted(
        search_titles(build_news_items(*stories), "etf")
    )
