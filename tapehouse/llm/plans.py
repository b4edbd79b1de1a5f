"""Predefined corpus pipelines over a folder of ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.collocations import mine_collocations
from tapehouse.llm.decontamination import find_contamination
from tapehouse.llm.frames import join_lookup, row_key
from tapehouse.llm.language_id import identify_languages, train_language_model
from tapehouse.llm.line_frequency import apply_line_rules
from tapehouse.llm.lm_scoring import (
    score_documents,
    train_attention_model,
    with_subword_ids,
)
from tapehouse.llm.main_text import extract_main_text
from tapehouse.llm.packing import pack_documents
from tapehouse.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from tapehouse.llm.sampling import select_binary_labels, held_out
from tapehouse.llm.simhash import find_near_duplicate_groups
from tapehouse.llm.spelling import group_variants, extract_word_occurrences
from tapehouse.llm.subwords import Vocabulary
from tapehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tapehouse.llm.unigram import compute_unigram_scores
from tapehouse.llm.warc import GAP, get_quarantined_gaps, read_archives, write_archives
from tapehouse.session import new_scratch_path, materialize_to_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_test_document() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training for evaluation."""
    return held_out(folds=5, fold=0)


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one column of ``labels``, excluding test documents."""
    return select_binary_labels(read_table(spark, folder, "labels"), column).where(
        ~is_test_document()
    )


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, using their text as of labelling."""
    return train_quality_model(
        read_table(spark, folder, "documents"),
        read_training_labels(spark, folder, "quality"),
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, the amount of per-source boilerplate removed, and whether it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_line_rules(read_table(spark, folder, "documents"))
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""
    segments_df = pack_documents(
        read_table(spark, folder, "documents"), Vocabulary.load(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each record's type, payload size and payload SHA-1.

    Quarantined byte ranges are logged to the ``_gaps`` table alongside the archives.
    """
    archive_path = new_scratch_path(spark, "archives")
    entries_df = read_archives(
        write_archives(read_table(spark, folder, "pages"), archive_path)
    )
    hashed_df = entries_df.withColumn(
        "payload_digest", F.coalesce(F.sha1("payload"), "payload_digest")
    )
    listing_df = materialize_to_table(
        hashed_df.drop("payload", "fields", "url"), "archive-listing"
    )
    get_quarantined_gaps(listing_df).write.parquet(f"{archive_path}/_gaps")
    records_df = listing_df.where(F.col("record_type") != GAP)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline, holding out 1/7."""
    is_held_out = held_out(folds=7, fold=2).alias("held_out")
    docs = read_table(spark, folder, "documents").select(
        row_key().alias("key"), is_held_out, "text"
    )
    is_training = ~F.col("held_out")

    # Duplicate rows get the same score, so one baseline row per key is enough.
    baseline_metrics = F.struct("n_tokens", "n_known", "train_tokens", "base_score")
    baseline_df = materialize_to_table(
        compute_unigram_scores(docs, is_training)
        .groupBy("key")
        .agg(F.max(baseline_metrics).alias("value")),
        "baseline",
    )

    vocabulary = Vocabulary.load(spark)
    encoded_df = materialize_to_table(
        with_subword_ids(docs, vocabulary).drop("text"), "subword-ids"
    )
    model = train_attention_model(
        encoded_df.where(is_training), vocabulary.size, spread_by=["key"]
    )
    joined_df = join_lookup(
        score_documents(encoded_df, model).drop("ids"),
        F.col("key"),
        baseline_df,
        "baseline",
    )
    return joined_df.select(
        "key.doc_id", "held_out", "baseline.*", "score", "n_subwords"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calibrated probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
    )
    return scored_df.select(
        "doc_id", is_test_document().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), fit_quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_test_document().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~is_test_document()))
    )
    return predictions_df.select(
        "doc_id", is_test_document().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text with host boilerplate removed."""
    return extract_main_text(read_table(spark, folder, "pages"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return every word in the corpus with its spelling variants, canonical form and group root."""
    return group_variants(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations per language by association score."""
    return mine_collocations(read_table(spark, folder, "documents"))
