from __future__ import annotations

import random
import re

import pytest

from tapehouse.llm import plans, plans_sql
from tapehouse.llm.decontamination import MAX_AUTOMATON_TEXT, find_contamination
from tapehouse.session import create_literal_df
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    text: str, items: list[tuple], window_size: int
) -> tuple[int, set[int], list[str]]:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(window_size, len(item_words := split_words(item_text)))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("max_automaton_text", [MAX_AUTOMATON_TEXT, 120])
def test_hits_match_reference_with_single_or_multiple_automata(
    spark, max_automaton_text
):
    rng = random.Random(2)

    def generate_random_text(max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "ab", "é", "É", "🙂", "7"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(i % 12, generate_random_text(7)) for i in range(18)]
    texts = [generate_random_text(60) for _ in range(150)]
    result_df = find_contamination(
        make_documents(spark, texts),
        create_literal_df(spark, items, ITEMS_SCHEMA),
        window=3,
        max_automaton_text=max_automaton_text,
    )
    for row in result_df.collect():
        hit_positions = [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ]
        assert (
            row.n_words,
            set(hit_positions),
            row.item_ids,
        ) == reference_contamination(row.text, items, 3)
        assert (row.n_hit, row.contaminated) == (
            len(set(hit_positions)),
            bool(hit_positions),
        )
        for span in row.spans:
            assert (
                split_words(row.text[span.start : span.end])
                == split_words(row.text)[span.first_word : span.end_word]
            )
            assert span.end_word not in hit_positions


def test_20_mb_benchmark_uses_single_scan(spark):
    words_expr = (
        "transform(sequence(1, 100), place -> md5(string(xxhash64(id, place) % 5000)))"
    )
    benchmark_df = spark.range(6500).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    item_words = benchmark_df.where("item_id = 4321").first().text.split()
    texts = [
        f"{generate_text(1, 300)} {' '.join(item_words[40:55])} {generate_text(2)}",
        " ".join(item_words[:9]),
    ]
    result_df = find_contamination(make_documents(spark, texts), benchmark_df)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert collect_by_id(result_df, "n_hit", "item_ids") == {
        0: (15, ["4321"]),
        1: (0, []),
    }


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [("sum", "What is 2 + 2?", "Four"), ("blank", None, None)]
    benchmark_df = create_literal_df(
        spark, items, "item_id string, question string, answer string"
    )
    text = "🙂é Quiz:\n  WHAT is 2+2 ?? -- four!  Somewhat is 2 2 fourteen."
    result_df = find_contamination(
        make_documents(spark, [text]), benchmark_df, fields=("question", "answer")
    )
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        "WHAT is 2+2 ?? -- four"
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(EDGE_CASE_ROWS[4][1].split()[-10:])
    benchmark_df = create_literal_df(
        spark,
        [
            (None, generate_text("twice")),
            (9, suffix),
            (10, suffix),
            (1, None),
            (2, "?!"),
        ],
        ITEMS_SCHEMA,
    )
    rows = find_contamination(make_edge_case_documents(spark), benchmark_df).collect()
    hits = sorted(
        (row.doc_id, row.n_hit, row.item_ids) for row in rows if row.contaminated
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert hits == [(-7, 60, [""]), (5, 10, ["10", "9"]), (6, 60, [""]), (6, 60, [""])]
    assert find_contamination(make_documents(spark, []), benchmark_df).count() == 0
    assert collect_by_id(
        find_contamination(make_documents(spark, ["a b"]), benchmark_df.limit(0)),
        "n_words",
        "n_hit",
    ) == {0: (2, 0)}


def test_sample_matches_sql(spark, sample):
    expected = run_sql(sample, plans_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_contamination(spark, sample), expected)
