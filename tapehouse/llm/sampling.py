"""Bounded samples of labelled documents for training classifiers. Sampling is hash-based and deterministic."""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.frames import sanitize_text
from tapehouse.session import materialize_to_table

MAX_CLASSES = 500


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("lot")), 11) / float(1 << 53)


def held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def select_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows where ``label_col`` is 0 or 1."""
    label = F.col(label_col).try_cast("int")
    return labels.where(label.isin(0, 1)).select("doc_id", label.alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` documents and materialize their distinct pairs of full ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are dropped. If an id has multiple
    labels or texts, the maximum is used. With ``balanced``, each label gets an equal share of ``max_rows`` so that rare
    classes are represented. Ids are sampled first and broadcast to avoid shuffling the corpus.
    """
    stratum = F.col("label").cast("string") if balanced else F.lit("all")
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.withColumn("stratum", stratum)
    stratum_sizes = doc_labels.groupBy("stratum").count().take(MAX_CLASSES + 1)
    if len(stratum_sizes) > min(MAX_CLASSES, max_rows):
        raise ValueError(
            f"cannot learn more than {min(MAX_CLASSES, max_rows)} different labels"
        )

    # Downsample each stratum to slightly above its quota so that it is small enough to rank in one task.
    quota = max_rows // max(len(stratum_sizes), 1)
    fractions = (
        (F.lit(name), F.lit((quota + 6 * math.sqrt(quota)) / size))
        for name, size in stratum_sizes
    )
    fraction = F.try_element_at(
        F.create_map(*chain.from_iterable(fractions)).cast("map<string, double>"),
        "stratum",
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(hash_fraction("doc_id"), "doc_id")
    )
    sampled_labels = (
        doc_labels.where(hash_fraction("doc_id") < fraction)
        .withColumn("rank", rank)
        .where(F.col("rank") <= quota)
    )

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    return materialize_to_table(
        deduplicated.select("text", "label").distinct(), "training-sample"
    )
