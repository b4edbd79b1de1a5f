"""Tests for task retries. Each task fails once after finishing its work, as if its executor were lost before reporting."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tapehouse.llm.collocations import mine_collocations
from tapehouse.llm.decontamination import find_contamination
from tapehouse.llm.language_id import identify_languages, train_language_model
from tapehouse.llm.line_frequency import apply_line_rules
from tapehouse.llm.lm_scoring import (
    score_documents,
    train_attention_model,
    with_subword_ids,
)
from tapehouse.llm.main_text import extract_main_text
from tapehouse.llm.packing import pack_documents
from tapehouse.llm.quality_classifier import score_quality, train_quality_model
from tapehouse.llm.simhash import find_near_duplicate_groups
from tapehouse.llm.spelling import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from tapehouse.llm.token_counts import TokenLedger, count_tokens
from tapehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tapehouse.llm.unigram import compute_unigram_scores
from tapehouse.llm.warc import read_archives, write_archives
from tapehouse.session import new_scratch_path, materialize_to_table
from tests.llm.corpora import make_documents_from_rows, generate_text


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(lang = 'de') AS label")


def run_line_rules(docs, _vocabulary):
    return apply_line_rules(docs)


def run_near_duplicate_detection(docs, _vocabulary):
    return find_near_duplicate_groups(docs)


def run_contamination_check(docs, _vocabulary):
    return find_contamination(
        docs, docs.where("doc_id = 3").selectExpr("doc_id AS item_id", "text")
    )


def run_archiving(docs, _vocabulary):
    pages_df = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    records_df = read_archives(
        write_archives(pages_df, new_scratch_path(docs.sparkSession, "test"))
    )
    return records_df.select("page_id", "record_type", "refers_to", "payload_digest")


def run_unigram_scoring(docs, _vocabulary):
    return compute_unigram_scores(docs, F.col("doc_id") > 5, max_broadcast_bytes=3_000)


def run_attention_scoring(docs, vocabulary):
    encoded_df = materialize_to_table(with_subword_ids(docs, vocabulary), "test")
    return score_documents(
        encoded_df, train_attention_model(encoded_df, vocabulary.size)
    )


def quality(docs, _vocabulary):
    return score_quality(docs, train_quality_model(docs, make_labels(docs)))


def run_toxicity_scoring(docs, _vocabulary):
    return score_toxicity(docs, train_toxicity_model(docs, make_labels(docs)))


def run_language_id(docs, _vocabulary):
    return identify_languages(docs, train_language_model(docs))


def run_token_counting(docs, vocabulary):
    ledger = TokenLedger(docs.sparkSession, new_scratch_path(docs.sparkSession, "test"))
    ledger.commit("crawl", count_tokens(docs, vocabulary))
    return ledger.totals()


def run_main_text_extraction(docs, _vocabulary):
    return extract_main_text(
        docs.selectExpr(
            "doc_id AS page_id", "source AS url", r"replace(text, '\n', '<p>') html"
        )
    )


def run_variant_grouping(docs, _vocabulary):
    return group_variants(extract_word_occurrences(docs), VariantConfig(min_count=1))


def run_collocation_mining(docs, _vocabulary):
    return mine_collocations(docs)


@pytest.fixture(scope="module")
def docs(spark):
    texts = (
        f"Accept all cookies\n{generate_text(doc_id % 40, 200)}" for doc_id in range(50)
    )
    rows = [
        (doc_id, text, "en" if doc_id % 4 else "de", "a")
        for doc_id, text in enumerate(texts)
    ]
    return materialize_to_table(
        make_documents_from_rows(spark, rows).coalesce(2), "test"
    )


def fail_first_attempt(map_in_arrow):
    def map_and_fail(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped by the test")

        return map_in_arrow(df, run_attempt, schema)

    return map_and_fail


@pytest.mark.parametrize(
    "job",
    [
        run_line_rules,
        pack_documents,
        run_archiving,
        run_unigram_scoring,
        run_attention_scoring,
        run_contamination_check,
        run_toxicity_scoring,
        quality,
        run_near_duplicate_detection,
        run_language_id,
        run_token_counting,
        run_main_text_extraction,
        run_variant_grouping,
        run_collocation_mining,
    ],
)
def test_task_retry_does_not_lose_or_duplicate_rows(docs, vocabulary, monkeypatch, job):
    expected = Counter(map(repr, job(docs, vocabulary).collect()))
    monkeypatch.setattr(
        type(docs), "mapInArrow", fail_first_attempt(type(docs).mapInArrow)
    )
    flaky_df = docs.mapInArrow(lambda batches: batches, docs.schema)
    assert (
        expected and Counter(map(repr, job(flaky_df, vocabulary).collect())) == expected
    )
