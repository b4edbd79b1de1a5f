"""A corpus-wide unigram model with add-one (Laplace) smoothing, used as a baseline for language-model scores.

A token is an ASCII-lowercased word or the end-of-text marker. The vocabulary grows with the corpus, so only the most
frequent tokens are broadcast. The rest are looked up with a join, and none is frequent enough to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import (
    LONG_SLICE_BYTES,
    Columns,
    annotate,
    map_batches,
    lengths_to_offsets,
    small_batches,
)
from tapehouse.llm.frames import join_lookup, unique_column_name, sanitize_text
from tapehouse.llm.words import TokenizedBatch
from tapehouse.session import materialize_to_table

MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 12

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


def count_tokens(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return each ``token`` with its ``count`` in the training documents and its ``occurrences`` in all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in small_batches(batches, slice_bytes=LONG_SLICE_BYTES):
            words = TokenizedBatch(pc.ascii_lower(batch["text"]))
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                words.index[train_mask[words.owner]], minlength=len(words.vocabulary)
            )
            yield {
                "token": words.vocabulary,
                "count": counts,
                "occurrences": np.bincount(words.index),
            }
            yield {
                "token": [_END_TOKEN],
                "count": [train_mask.sum()],
                "occurrences": [len(train_mask)],
            }

    texts = docs.select(
        sanitize_text().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    partial_counts = map_batches(
        texts, count_partition, "token string, count long, occurrences long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("count").alias("count"), F.sum("occurrences").alias("occurrences")
    )


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with its score under a unigram model fitted on the documents where ``is_training`` is true.

    Adds ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``, the number ``N`` of training tokens;
    and ``base_score``, the sum of ``log10((count + 1) / (N + V + 1))``, where ``V`` is the training vocabulary size.

    A null or empty text counts as a single end token, and long texts are not truncated. Duplicate rows are each counted
    and scored; ids are ignored. With no training rows all scores are 0, and empty input returns an empty DataFrame.
    Existing columns with the output names are overwritten.
    """
    counts = materialize_to_table(count_tokens(docs, is_training), "token-counts")
    totals = counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.sum("occurrences")
    ).first()
    train_tokens, vocab_size, corpus_tokens = (value or 0 for value in totals)

    # A broadcast token's share of the byte budget is at most its share of the corpus, so the total stays within budget.
    entry_bytes = F.octet_length("token") + _BYTES_PER_ENTRY
    is_frequent = (
        F.col("occurrences") >= entry_bytes * (corpus_tokens / max_broadcast_bytes)
    ) | (F.col("token") == _END_TOKEN)
    row_id_col, frequent_col, rare_col = (
        unique_column_name(docs, name)
        for name in ("row", "frequent_tokens", "rare_tokens")
    )
    scored = _score_frequent_tokens(docs, counts.where(is_frequent), frequent_col).drop(
        "text"
    )
    scored = materialize_to_table(
        scored.withColumn(row_id_col, F.monotonically_increasing_id()),
        "frequent-scores",
    )

    rare_sums = F.struct(
        F.count("*").alias("n_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_counts"),
    )
    rare_scores = (
        scored.select(
            F.col(row_id_col).alias("key"),
            F.explode(F.col(frequent_col)["rare"]).alias("token"),
        )
        .join(
            counts.where(~is_frequent & (F.col("count") > 0)).select("token", "count"),
            "token",
        )
        .groupBy("key")
        .agg(rare_sums.alias("value"))
    )

    def sum_frequent_and_rare(field: str) -> Column:
        return F.col(frequent_col)[field] + F.coalesce(F.col(rare_col)[field], F.lit(0))

    n_tokens = F.col(frequent_col)["n_tokens"]
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": sum_frequent_and_rare("n_known"),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": sum_frequent_and_rare("log_counts")
        - n_tokens * math.log10(train_tokens + vocab_size + 1),
    }
    return (
        join_lookup(scored, F.col(row_id_col), rare_scores, rare_col)
        .withColumns(output_columns)
        .drop(row_id_col, frequent_col, rare_col)
    )


def _score_frequent_tokens(
    docs: DataFrame, frequent_counts: DataFrame, output_col: str
) -> DataFrame:
    """Add a struct column with each text's sums over its frequent tokens and an array of its remaining rare tokens."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.select("token", "count").toArrow().combine_chunks()
    )

    def score_batch(texts: pa.StringArray) -> Columns:
        words = TokenizedBatch(pc.ascii_lower(texts))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        )
        counts = _lookup_token_counts(tokens, broadcast_counts.value)
        is_known = counts > 0
        log_counts = np.log10(np.maximum(counts, 0) + 1)
        is_rare = (counts < 0)[words.index]
        rare_offsets = lengths_to_offsets(
            np.bincount(words.owner[is_rare], minlength=len(texts))
        )
        fields = {
            "n_tokens": words.counts() + 1,
            "n_known": (words.totals(is_known) + is_known[-1]).astype(np.int64),
            "log_counts": words.totals(log_counts) + log_counts[-1],
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.vocabulary.take(words.index[is_rare])
            ),
        }
        return {output_col: pa.RecordBatch.from_pydict(fields).to_struct_array()}

    struct_type = (
        "struct<n_tokens: long, n_known: long, log_counts: double, rare: array<string>>"
    )
    return annotate(
        docs, score_batch, f"{output_col} {struct_type}", slice_bytes=LONG_SLICE_BYTES
    )


def _lookup_token_counts(
    tokens: pa.StringArray, frequent_counts: pa.Table
) -> np.ndarray:
    """Return the count of each token, or -1 if it is not in ``frequent_counts``. ``tokens`` must be distinct.

    Arrow rebuilds its hash table on every call, so the small ``tokens`` array is the build side and the large
    ``frequent_counts`` table is the probe side.
    """
    indices = pc.index_in(frequent_counts["token"], tokens)
    counts = np.full(len(tokens), -1)
    counts[indices.drop_null().to_numpy()] = (
        frequent_counts["count"].filter(indices.is_valid()).to_numpy()
    )
    return counts
