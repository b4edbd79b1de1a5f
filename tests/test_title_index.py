"""Tests for the persisted trigram index of news titles. All headlines are synthetic."""

from __future__ import annotations

import random
from functools import partial

import pytest

from tapehouse import MarketData, sync_news
from tapehouse.jobs.news import compact_news, search_watch_list
from tapehouse.operators.title_index import (
    match_keywords,
    plan_searches,
    title_postings,
    get_keyword_trigrams,
)
from tests.builders import (
    make_fetched_news,
    make_df,
    collect_sorted,
    capture_read_paths,
    get_operator_row_counts,
    override_spark_conf,
    crash_before_write,
)


def make_random_texts(seed: int, count: int, length_limit: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aAb%药😀\n", k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def test_watch_list_matches_substring_search_after_each_load_and_compaction(store):
    pub_times = [f"2024-01-{day} 09:00:00" for day in (28, 29, 30)] * 100
    stories = make_fetched_news(
        {"title": title, "pub_time": time}
        for title, time in zip(make_random_texts(1, 300, 16), pub_times)
    )
    keywords = [*make_random_texts(2, 150, 7), "aaaa", "aaaa", "zzz"]

    def compute_expected_summary(items: list[tuple], keyword: str) -> tuple:
        n_postings = sum(
            trigram in title.lower()
            for *_, title in items
            for trigram in get_keyword_trigrams(keyword)
        )
        matches = [
            (time, news_id)
            for news_id, time, title in items
            if keyword.lower() in title.lower()
        ]
        return (
            keyword,
            n_postings,
            len(matches),
            max(matches, key=lambda story: story[0], default=(None, None))[1],
        )

    loads = [
        partial(sync_news, fetched=df) for df in (stories.where("seq <= 100"), stories)
    ]
    for job in (*loads, compact_news):
        job(store)
        items = collect_sorted(store.read("news_items"), "news_id", "pub_time", "title")
        expected = [
            compute_expected_summary(items, keyword)
            for keyword in sorted(set(keywords))
            if len(keyword) >= 3
        ]
        assert (
            collect_sorted(
                search_watch_list(
                    store, make_df("keyword", zip([*keywords, None]))
                ).summary
            )
            == expected
        )
    assert sum(n_matches > 1 for _, _, n_matches, _ in expected) > 10


def test_non_consecutive_trigrams_do_not_match():
    items = make_df(
        "news_id api pub_time title",
        [("1", "news", "now", "abc bcd"), ("2", "news", "now", "xABCD")],
    )
    postings = title_postings(items)
    assert collect_sorted(
        match_keywords(
            plan_searches(make_df("keyword", [("abcd",)]), postings), postings
        ),
        "news_id",
    ) == ["2"]


def test_common_trigram_does_not_cause_join_explosion(spark):
    titles = spark.range(2000).selectExpr(
        "string(id) AS news_id", "'etf' || md5(string(id)) AS title"
    )
    postings = title_postings(
        titles.selectExpr("*", "'news' AS api", "'now' AS pub_time")
    )
    matches = match_keywords(
        plan_searches(titles.selectExpr("left(title, 12) AS keyword"), postings),
        postings,
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(matches.collect()) == 2000
    assert max(get_operator_row_counts(matches, "Join")) < postings.count()


def test_search_prunes_partitions_by_trigram_and_matching_date(store):
    titles = [
        "Bank shares rise",
        "An ETF is launched",
        "Copper futures fall",
        "etf flows turn",
    ]
    sync_news(
        store,
        make_fetched_news(
            {"title": text, "pub_time": f"2024-01-1{day} 09:00"}
            for day, text in enumerate(titles)
        ),
    )
    with capture_read_paths() as paths:
        result = MarketData(store).news("20240110", "20240112", keyword="Etf")
    assert collect_sorted(result, "title") == ["An ETF is launched"]
    assert len([path for path in paths if "title_postings" in path]) == 1
    assert [path.rpartition("=")[2] for path in paths if "news_items" in path] == [
        "20240111"
    ]
    assert (
        MarketData(store)
        .news("20240110", "20240113", keyword="no such title")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="at least 3"):
        MarketData(store).news("20240110", "20240113", keyword="et")


@pytest.mark.parametrize("stop_at", ["news_items", "title_postings"])
def test_load_indexes_only_new_stories_and_index_stays_consistent_after_crash(
    store, stop_at
):
    stories = make_fetched_news(
        [{"title": "abc"}, {"title": "abc", "content": "revised"}, {"title": "xyz"}]
    )
    sync_news(store, stories.where("seq = 1"))
    with crash_before_write(stop_at):
        sync_news(store, stories)
    assert (
        collect_sorted(store.read("title_postings"), "trigram")
        == collect_sorted(store.read("news_items"), "title")
        == ["abc"]
    )
    sync_news(store, stories)
    assert collect_sorted(store.read("title_postings"), "trigram") == ["abc", "xyz"]
