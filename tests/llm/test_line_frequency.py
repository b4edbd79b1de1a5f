from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tapehouse.llm import plans, plans_sql
from tapehouse.llm.line_frequency import LineRules, apply_line_rules
from tapehouse.llm.text_stats import compute_text_stats
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_filter_results_match_reference(spark, sample):
    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(re.findall(r"[^\W_]+", line.lower())))

    docs = plans.read_table(spark, sample, "documents").collect()
    distinct_docs = {(doc.source, doc.text) for doc in docs}
    host_counts = Counter(host for host, _ in distinct_docs)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(map(normalize_line, text.split("\n"))) - {""}
    )

    def evaluate_document(host: str, text: str) -> tuple[bool, int]:
        n_words, *_, n_repeated = reference_metrics(text)
        frequent_lines = [
            line
            for line in text.split("\n")
            if line_counts[host, normalize_line(line)]
            > max(10, host_counts[host] / 100)
        ]
        n_removed = reference_metrics(" ".join(frequent_lines))[0]
        return (
            n_words - n_removed >= 10
            and 5 * n_repeated <= n_words
            and 10 * n_removed <= 7 * n_words,
            n_removed,
        )

    expected = {doc.doc_id: evaluate_document(doc.source, doc.text) for doc in docs}
    assert any(n_removed for _, n_removed in expected.values())
    assert (
        collect_by_id(
            plans.line_rule_verdicts(spark, sample), "kept", "n_removed_words"
        )
        == expected
    )


def test_text_stats_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "é🙂 ", "\n", "\r\n", "#<", "\t", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)
    ] + ["a " * 5, "a " * 6]
    actual = collect_by_id(
        make_documents(spark, texts).withColumn("m", compute_text_stats(F.col("text"))),
        "m",
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == dict(
        enumerate(map(reference_metrics, texts))
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    menu = generate_text("menu", 40)
    rows = [
        (n, f"Page {n}: all RIGHTS reserved!\n{generate_text(n)}\n---", "en", "big")
        for n in range(3)
    ]
    rows += [
        (
            3,
            f"{generate_text(3)}\n  page 77 -- all rights, reserved\npage 1 all rights reserved",
            "en",
            "big",
        )
    ]
    rows += [
        (
            10 + n,
            f"Page 1 all rights reserved\n{generate_text(n)}",
            "en",
            "at the limit",
        )
        for n in range(3)
    ]
    rows += [
        (20 + n, f"{menu}\n{generate_text(n, n_words)}\n---", "en", None)
        for n, n_words in enumerate((8, 16, 17, 90))
    ]
    rows += [(30 + n, generate_text("copied"), "en", "big") for n in range(9)]
    rows += [
        (
            40,
            "\n".join(f"again\n{generate_text(n)}" for n in range(50, 59)),
            "en",
            "big",
        )
    ]

    with simulate_cluster(spark):
        result_df = apply_line_rules(
            make_documents_from_rows(spark, rows), rules=LineRules(max_documents=3)
        )
        actual = collect_by_id(result_df, "clean_text", "n_removed_lines", "kept")

    assert actual[0] == (f"{generate_text(0)}\n---", 1, True)
    assert actual[3] == (generate_text(3), 2, True)
    assert [actual[20 + n][1:] for n in range(4)] == [
        (1, False),
        (1, False),
        (1, True),
        (1, True),
    ]
    expected_unchanged = {
        doc_id: (text, 0, True)
        for doc_id, text, _, _ in rows
        if doc_id in (10, 11, 12) or doc_id >= 30
    }
    assert {
        doc_id: actual[doc_id] for doc_id in expected_unchanged
    } == expected_unchanged


def test_removes_only_lines_exceeding_max_host_share(spark):
    texts = [
        f"{'common' if n < 11 else 'rarer' if n < 21 else ''}\n{generate_text(n)}"
        for n in range(100)
    ]
    docs = make_documents(spark, texts).withColumn(
        "url", F.concat(F.lit("https://example.org/"), F.col("doc_id"))
    )
    result_df = apply_line_rules(
        docs, F.try_parse_url("url", F.lit("HOST")), LineRules(2, max_host_share=0.1)
    )
    assert {
        doc_id
        for doc_id, n_removed in collect_by_id(result_df, "n_removed_lines").items()
        if n_removed
    } == set(range(11))


def test_removes_frequent_lines_from_all_duplicate_documents(spark):
    texts = [f"Home\n{generate_text(min(doc_id, 11))}" for doc_id in range(400)]
    with simulate_cluster(spark):
        assert set(
            collect_by_id(
                apply_line_rules(make_documents(spark, texts)), "n_removed_lines"
            ).values()
        ) == {1}


def test_evaluates_every_edge_case_row(spark):
    result_df = apply_line_rules(make_edge_case_documents(spark))
    rows = result_df.collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in rows
    ) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert all(
        row.clean_text == row.text and row.kept == (row.n_words >= 10) for row in rows
    )
    assert {(row.measures, row.removal, row["a.b"]) for row in rows} == {("mine",) * 3}
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert apply_line_rules(make_documents(spark, [])).count() == 0


def test_sample_matches_sql(spark, sample):
    assert_same_rows(
        plans.line_rule_verdicts(spark, sample),
        run_sql(sample, plans_sql.LINE_RULE_VERDICTS),
    )
