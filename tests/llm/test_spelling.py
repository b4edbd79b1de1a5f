"""Tests for spelling variant grouping. All word data is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.automata import (
    Tape,
    accepted_pairs,
    insert,
    build_minimal_acceptor,
    replace,
)
from tapehouse.llm.plans import read_table, spelling_variants
from tapehouse.llm.spelling import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from tapehouse.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    make_documents,
    make_edge_case_documents,
)


def split_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_variants(
    counts: Counter, config: VariantConfig = VariantConfig()
) -> list[tuple]:
    """Group spelling variants by brute force, enumerating every single-character edit of each word."""
    word_counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    letters = ["", *set("".join(word_counts))]
    neighbours = {}
    preferred_forms = {}
    for word, n in word_counts.items():
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbours[word] = {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        } & word_counts.keys() - {word}
        best = min(
            neighbours[word],
            key=lambda other: (-word_counts[other], other),
            default=None,
        )
        preferred_forms[word] = (
            best if best and word_counts[best] >= config.min_ratio * n else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sorted(
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbours[w]),
            word_counts.get(preferred_forms[w]),
        )
        for w, n in word_counts.items()
    )


def build_acceptor(*word_lists: list[str]):
    words = [word for word_list in word_lists for word in word_list]
    is_list_start = np.array(
        [i == 0 for word_list in word_lists for i in range(len(word_list))]
    )
    return build_minimal_acceptor(
        np.array([*map(ord, "".join(words))]),
        np.array([*map(len, words)]),
        is_list_start,
    )


def word_sets(length: int):
    words = st.text("abc", min_size=length, max_size=length).map(
        lambda word: word + " "
    )
    return st.sets(words, min_size=1).map(sorted)


@given(word_sets(3), word_sets(4))
def test_acceptor_has_one_state_per_suffix_set(short_words, long_words):
    suffix_sets = {
        frozenset(other[depth:] for other in words if other[:depth] == word[:depth])
        for words in (short_words, long_words)
        for word in words
        for depth in range(len(word) + 1)
    }
    assert len(build_acceptor(short_words, long_words)[0].first_arc) - 1 == len(
        suffix_sets
    )


@given(word_sets(3), word_sets(4))
def test_composition_accepts_each_single_edit_pair_once(short_words, long_words):
    acceptor, initial_states = build_acceptor(short_words, long_words)
    words = short_words + long_words
    short_tape = Tape(initial_states[:1], np.array([0]))
    long_tape = Tape(initial_states[1:], np.array([len(short_words)]))

    def get_accepted_pairs(edit, output_tape):
        return sorted(
            (words[a], words[b])
            for a, b in np.hstack(
                [*accepted_pairs(acceptor, edit, short_tape, output_tape)]
            ).T
        )

    substitution_pairs = [
        (a, b)
        for a, b in product(short_words, short_words)
        if a < b and sum(map(str.__ne__, a, b)) == 1
    ]
    insertion_pairs = [
        (a, b)
        for a, b in product(short_words, long_words)
        if a in {b[:pos] + b[pos + 1 :] for pos in range(4)}
    ]
    assert (
        get_accepted_pairs(replace, short_tape),
        get_accepted_pairs(insert, long_tape),
    ) == (substitution_pairs, insertion_pairs)


def test_resolves_preferred_forms_and_roots_with_alphabetical_tiebreak(spark):
    counts = {
        "marrow": 125,
        "narrow": 125,
        "barrow": 25,
        "barrows": 5,
        "harrow": 26,
        "sparrow": 4,
        "arrow": 900,
    }
    docs = make_documents(
        spark, [f"{word.title()}1 " * n for word, n in counts.items()]
    )
    assert collect_sorted(group_variants(extract_word_occurrences(docs))) == [
        ("barrow", "marrow", "marrow", 25, 4, 125),
        ("barrows", "barrow", "marrow", 5, 1, 25),
        ("harrow", None, "harrow", 26, 3, None),
        ("marrow", None, "marrow", 125, 3, None),
        ("narrow", None, "narrow", 125, 3, None),
    ]


@pytest.mark.parametrize("partition_words", [2, 512])
def test_dense_vocabulary_matches_brute_force_regardless_of_partitioning(
    spark, partition_words
):
    rng = random.Random(1)
    spellings = ["".join(rng.choices("abÿ🙂", k=rng.randint(1, 7))) for _ in range(900)]
    counts = Counter(
        {
            word: rng.choice([1, 1, 2, 4, 9])
            for word in [*spellings, "ab" * 400, "ab" * 400 + "b"]
        }
    )
    words_df = create_literal_df(
        spark,
        [(word,) for word in (*counts.elements(), None, "", "a b")],
        "word string",
    )
    config = VariantConfig(
        min_length=1, min_count=1, min_ratio=2, partition_words=partition_words
    )
    with simulate_cluster(spark):
        assert collect_sorted(group_variants(words_df, config)) == reference_variants(
            counts, config
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    counts = Counter(word for row in EDGE_CASE_ROWS for word in split_words(row[1]))
    assert collect_sorted(
        group_variants(extract_word_occurrences(make_edge_case_documents(spark)))
    ) == reference_variants(counts)
    assert (
        group_variants(extract_word_occurrences(make_documents(spark, []))).count() == 0
    )


def test_sample_variants_match_brute_force(spark, sample):
    counts = Counter(
        word
        for row in read_table(spark, sample, "documents").collect()
        for word in split_words(row.text)
    )
    assert collect_sorted(spelling_variants(spark, sample)) == reference_variants(
        counts
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="more common"):
        VariantConfig(min_ratio=1)
