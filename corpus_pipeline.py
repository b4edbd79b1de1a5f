"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the source tables.
All stages except the last preserve the input columns, regardless of their names. Null and empty texts are dropped in
the first stage and duplicate rows in the third. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.decontamination import find_contamination
from tapehouse.llm.line_frequency import apply_line_rules
from tapehouse.llm.packing import pack_documents
from tapehouse.llm.plans import fit_quality_model, read_table
from tapehouse.llm.quality_classifier import score_quality
from tapehouse.llm.simhash import SimHashConfig, drop_near_duplicates
from tapehouse.llm.subwords import Vocabulary
from tapehouse.session import materialize_to_table


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines and drop documents that are too short after cleaning or were too repetitive.

    Null and empty texts count as too short. ``n_chars`` is recomputed only for documents whose text changed.
    """
    filtered_df = apply_line_rules(
        _nest_original_row(docs, "doc_id", "text", "source")
    ).where("kept")
    document = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("n_removed_lines") > 0, F.length("clean_text")
        ).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    return filtered_df.select(document.alias("document")).select("document.*")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the source documents because the first stage removes many of the negative examples.
    """
    scored_df = score_quality(
        _nest_original_row(docs, "text"), fit_quality_model(spark, sf_dir)
    )
    return scored_df.where(F.col("predicted") == 1).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest document ID in each group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, radius=4))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are never flagged."""
    flagged_df = find_contamination(
        _nest_original_row(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return flagged_df.where(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token IDs and their checksum.

    Null or empty text yields only the end token. Long texts span multiple chunks, and duplicate rows are each packed.
    """
    return pack_documents(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", strip_boilerplate),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_to_table(stage(spark, df, sf_dir), name)
    return df


def _nest_original_row(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and nest the full row in ``document`` so added columns cannot overwrite it."""
    return docs.select(*required_columns, F.struct("*").alias("document"))
