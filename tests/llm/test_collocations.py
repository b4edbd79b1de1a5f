"""Tests for quotient filters and collocation mining. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.llm.collocations import CollocationRules, score_split, mine_collocations
from tapehouse.llm.phrase_counts import ShardingConfig
from tapehouse.llm.plans import read_table, top_collocations
from tapehouse.llm.plans_sql import TOP_COLLOCATIONS
from tapehouse.llm.quotient_filter import (
    KeySpace,
    KeyCounts,
    build_range_filters,
    merge_filters,
)
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    simulate_cluster,
    make_documents_from_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_collocations(
    docs, rules: CollocationRules = CollocationRules()
) -> list[tuple]:
    counts_by_lang, rows = defaultdict(Counter), []
    for doc in docs.collect():
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (doc.text or "").encode().lower().decode()
        ):
            counts_by_lang["und" if doc.lang is None else doc.lang].update(
                spans(re.findall(r"[^ \t]+", segment), rules.longest)
            )
    for lang, counts in sorted(counts_by_lang.items()):
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= rules.min_count
        }
        nested = {
            subphrase
            for ngram, count in candidates.items()
            for subphrase in spans(ngram, len(ngram) - 1)
            if 100 * count >= rules.nested_percent * counts[subphrase]
        }
        n_words, scored = (
            sum(count for ngram, count in counts.items() if len(ngram) == 1),
            [],
        )
        for ngram in candidates.keys() - nested:
            count, splits = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(ngram),
                    count,
                    left,
                    right,
                    n_words,
                    10**6 * count * count // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[: rules.top], 1)]
    return rows


def spans(words, max_length: int) -> list[tuple]:
    return [
        tuple(words[i : i + size])
        for size in range(1, max_length + 1)
        for i in range(len(words) - size + 1)
    ]


@given(
    st.data(),
    st.integers(2, 3),
    st.sampled_from([1, 5, 21, 22, 32, 42]),
    st.integers(0, 9),
)
def test_merged_filters_preserve_ngram_counts(data, ngram_size, id_bits, range_bits):
    ids = st.one_of(st.integers(0, 1), st.integers(0, 2**id_bits - 1))
    shards = data.draw(
        st.lists(st.lists(st.tuples(*[ids] * ngram_size), max_size=30), max_size=4)
    )
    key_space = KeySpace(ngram_size, id_bits)
    filters_by_range = defaultdict(list)
    actual = []
    bits = max(key_space.bits - range_bits, 0)
    for shard in shards:
        for key_range, range_filter in build_range_filters(
            key_space.count(np.array(shard, np.int64).reshape(-1, ngram_size).T), bits
        ):
            filters_by_range[key_range].append(range_filter)
    for key_range, filters in filters_by_range.items():
        key_counts = merge_filters(filters, key_range, bits)
        actual += zip(
            map(tuple, key_space.ids(key_counts).tolist()),
            key_counts.counts.tolist(),
            strict=True,
        )
    assert sorted(actual) == sorted(
        Counter(ngram for shard in shards for ngram in shard).items()
    )


def test_filter_distinguishes_keys_by_overflow_bits_and_supports_large_counts():
    key_counts = KeyCounts(
        *np.array([[7, 7, 7], [1, 2, 1], [2**40, 1, 3]], np.uint64)
    ).summed()
    [(key_range, range_filter)] = build_range_filters(key_counts, 64)
    assert np.array(range_filter.tally(key_range, 64)).tolist() == [
        [7, 7],
        [1, 2],
        [2**40 + 3, 1],
    ]


def test_filters_are_smaller_than_raw_keys_and_ranges_are_balanced():
    key_space = KeySpace(3, 20)
    filters = [
        range_filter
        for _, range_filter in build_range_filters(
            key_space.count(np.indices((40, 40, 40)).reshape(3, -1)), 56
        )
    ]
    assert (
        sum(len(buffer) for range_filter in filters for buffer in range_filter[1:])
        < 7 * 40**3
    )
    assert max(range_filter.n_keys for range_filter in filters) < 1.1 * 40**3 / 16


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 + 1
    left_count = 10**14 + 2
    right_count = 10**14 + 1
    assert (
        spark.range(1)
        .select(score_split(*map(F.lit, (phrase_count, left_count, right_count))))
        .first()[0]
        == 999_999
    )


def test_handles_phrase_boundaries_overlaps_nesting_and_ties(spark):
    docs = make_documents(spark, ["New York\tcity, ha ha ha ha; b É! a É\rx"] * 10)
    assert collect_sorted(mine_collocations(docs)) == [
        ("en", 1, "new york city", 10, 10, 10, 120, 1_000_000),
        ("en", 2, "a É", 10, 10, 20, 120, 500_000),
        ("en", 3, "b É", 10, 10, 20, 120, 500_000),
        ("en", 4, "ha ha ha", 20, 40, 30, 120, 333_333),
    ]


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(shard_bytes=3000, merge_bits=2)]
)
def test_longer_phrases_match_reference_regardless_of_sharding(spark, sharding):
    languages = ["en", None, "und", ""] * 50
    rows = [
        (doc_id, generate_text(doc_id, 100, ["a", "ö", "K"]), lang, "a")
        for doc_id, lang in enumerate(languages)
    ]
    docs = make_documents_from_rows(spark, rows)
    rules = CollocationRules(longest=4, min_count=2, top=500, sharding=sharding)
    with simulate_cluster(spark):
        assert collect_sorted(mine_collocations(docs, rules)) == reference_collocations(
            docs, rules
        )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rules = CollocationRules(min_count=1)
    assert collect_sorted(mine_collocations(docs, rules)) == reference_collocations(
        docs, rules
    )
    assert mine_collocations(make_documents(spark, [None, ""])).count() == 0
    assert mine_collocations(make_documents(spark, [])).count() == 0


def test_sample_matches_reference_and_sql(spark, sample):
    collocations_df = top_collocations(spark, sample)
    assert collect_sorted(collocations_df) == reference_collocations(
        read_table(spark, sample, "documents")
    )
    assert_same_rows(collocations_df, run_sql(sample, TOP_COLLOCATIONS))
