"""Compute exact counts of frequent words and phrases using quotient filters merged across shards.

Texts are hash-partitioned into shards of bounded size. A phrase cannot be more frequent than its words, so only
frequent words get ids. Each shard receives only the ids of its own words, so the vocabulary is never broadcast. A shard
counts its n-grams in one filter per key range, and filters for the same range are then merged. A phrase takes one slot
per shard regardless of its frequency, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import Columns, map_cogroups, map_groups, translate_bytes
from tapehouse.llm.frames import sanitize_text
from tapehouse.llm.quotient_filter import (
    FILTER_SCHEMA,
    KeySpace,
    QuotientFilter,
    KeyCounts,
    build_range_filters,
    merge_filters,
)
from tapehouse.llm.words import TokenizedBatch
from tapehouse.session import materialize_to_table

UNKNOWN_LANGUAGE = "und"

# Phrases never span these punctuation marks or line breaks.
_PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS.encode(), b"\n" * len(_PHRASE_DELIMITERS)
).lower()

_CHUNK_CHARACTERS = 1 << 16
_FILTER_KEY_COLUMNS = ("size", "key_range", "shard")
_SHARD_FILTERS_SCHEMA = f"size int, key_range long, shard long, {FILTER_SCHEMA}"
_COUNTS_SCHEMA = "ids array<long>, f long"


@dataclass(frozen=True)
class ShardingConfig:
    """Each shard holds about ``shard_bytes`` of text, and each merge combines at most ``2 ** merge_bits`` filters.

    Larger shard counts are merged in multiple rounds, so filters never shrink to a few keys. Neither setting affects
    the results.
    """

    shard_bytes: int = 8 << 20
    merge_bits: int = 12


@dataclass(frozen=True)
class PhraseCounts:
    """Word and phrase frequencies for a corpus.

    ``words`` has columns ``id``, ``lang``, ``word`` and frequency ``f``; ``phrases`` has ``ids`` and ``f``.
    ``totals`` has the total word count ``n`` per ``lang``, including rare words.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    longest: int,
    min_count: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> PhraseCounts:
    """Count words, and phrases of 2 to ``longest`` words, that occur at least ``min_count`` times in a language."""
    total_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()))).first()[0] or 1
    n_shards = math.ceil(total_bytes / sharding.shard_bytes)
    sharded_df = _assign_shards(docs, n_shards)

    schema = "shard long, lang string, word string, f long"
    shard_words_df = materialize_to_table(
        map_groups(sharded_df, ["shard"], _count_words, schema), "shard-words"
    )
    words_df, id_bits = _assign_word_ids(
        shard_words_df.groupBy("lang", "word")
        .agg(F.sum("f").alias("f"))
        .where(F.col("f") >= min_count)
    )
    shard_word_ids_df = shard_words_df.drop("f").join(
        words_df.drop("f"), ["lang", "word"]
    )

    # Each round splits the key ranges by the same factor as it reduces the shard count, keeping merges about shard-sized.
    shard_bits = (n_shards - 1).bit_length()
    range_bits = min(shard_bits, sharding.merge_bits)
    filters_df = map_cogroups(
        sharded_df,
        shard_word_ids_df,
        "shard",
        partial(_build_filters, longest, id_bits, range_bits),
        _SHARD_FILTERS_SCHEMA,
    )
    while range_bits < shard_bits:
        step = min(shard_bits - range_bits, sharding.merge_bits)
        filters_df = map_groups(
            filters_df,
            _FILTER_KEY_COLUMNS,
            partial(_merge_and_split_filters, id_bits, range_bits, step),
            _SHARD_FILTERS_SCHEMA,
        )
        range_bits += step
    phrases_df = map_groups(
        filters_df,
        _FILTER_KEY_COLUMNS,
        partial(_merge_and_extract_phrases, id_bits, range_bits, min_count),
        _COUNTS_SCHEMA,
    )
    return PhraseCounts(
        words_df,
        materialize_to_table(phrases_df, "phrases"),
        shard_words_df.groupBy("lang").agg(F.sum("f").alias("n")),
    )


def _assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign texts to shards by hash, first chunking long texts at phrase delimiters to spread them across shards."""
    text = F.col("text")
    chunk_pattern = f"(?s).{{1,{_CHUNK_CHARACTERS}}}+[^{_PHRASE_DELIMITERS}]*+"
    chunks = F.when(
        F.octet_length(text) > _CHUNK_CHARACTERS,
        F.regexp_extract_all(text, F.lit(chunk_pattern), 0),
    )
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    return (
        docs.select("doc_id", lang.alias("lang"), sanitize_text().alias("text"))
        .select(
            "doc_id",
            "lang",
            F.posexplode(F.coalesce(chunks, F.array(text))).alias("place", "text"),
        )
        .select(
            F.pmod(F.xxhash64("doc_id", "place", "text"), F.lit(n_shards)).alias(
                "shard"
            ),
            "lang",
            "text",
        )
    )


def _assign_word_ids(words_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign each word an ``id`` by interleaving per-partition row numbers. Also return the id width in bits."""
    indexed_df = materialize_to_table(
        words_df.withColumn("mark", F.monotonically_increasing_id()), "frequent-words"
    )
    partition_id = F.shiftright("mark", 33)
    row_index = F.col("mark") % (1 << 33)
    n_partitions, n_rows = (
        1 + (max_index or 0)
        for max_index in indexed_df.agg(F.max(partition_id), F.max(row_index)).first()
    )
    return (
        indexed_df.withColumn("id", row_index * n_partitions + partition_id).drop(
            "mark"
        ),
        (n_partitions * n_rows).bit_length(),
    )


def _tokenize_by_language(
    texts: pa.Table,
) -> Iterator[tuple[pa.Scalar, TokenizedBatch]]:
    """Yield each language with its lowercased tokens. A token's ``owner`` is its segment between phrase delimiters."""
    for lang in texts["lang"].unique():
        lang_texts = (
            texts["text"].filter(pc.equal(texts["lang"], lang)).combine_chunks()
        )
        yield lang, TokenizedBatch(
            pc.split_pattern(
                translate_bytes(lang_texts, _NORMALIZATION_TABLE), "\n"
            ).flatten()
        )


def _count_words(texts: pa.Table) -> Columns:
    languages, token_batches = zip(*_tokenize_by_language(texts), strict=True)
    vocabulary_sizes = [len(batch.vocabulary) for batch in token_batches]
    return {
        "shard": pa.repeat(texts["shard"][0], sum(vocabulary_sizes)),
        "lang": pa.concat_arrays(list(map(pa.repeat, languages, vocabulary_sizes))),
        "word": pa.concat_arrays([batch.vocabulary for batch in token_batches]),
        "f": np.concatenate([np.bincount(batch.index) for batch in token_batches]),
    }


def _encode_word_ids(texts: pa.Table, ids: pa.Table) -> np.ndarray:
    """Encode a shard's words as a sequence of ids, using -1 for rare words and segment boundaries."""
    streams = []
    for lang, words in _tokenize_by_language(texts):
        lang_word_ids = ids.filter(pc.equal(ids["lang"], lang))
        vocabulary_ids = (
            lang_word_ids["id"]
            .take(pc.index_in(words.vocabulary, lang_word_ids["word"]))
            .fill_null(-1)
            .to_numpy()
        )
        streams.append(
            np.insert(
                vocabulary_ids[words.index],
                np.flatnonzero(np.diff(words.owner, prepend=-1)),
                -1,
            )
        )
    return np.concatenate(streams)


def _build_filters(
    longest: int, id_bits: int, range_bits: int, texts: pa.Table, ids: pa.Table
) -> Columns:
    stream, shard = (
        _encode_word_ids(texts, ids),
        texts["shard"][0].as_py() >> range_bits,
    )
    starts, rows = np.flatnonzero(stream >= 0), []
    stream = np.append(stream, -1)
    for ngram_size in range(2, longest + 1):
        key_space, starts = (
            KeySpace(ngram_size, id_bits),
            starts[stream[starts + ngram_size - 1] >= 0],
        )
        key_counts = key_space.count(
            [stream[starts + offset] for offset in range(ngram_size)]
        )
        filters = build_range_filters(
            key_counts, _remaining_key_bits(key_space, range_bits)
        )
        rows.extend(
            (ngram_size, key_range, shard, *range_filter)
            for key_range, range_filter in filters
        )
    return _rows_to_columns(rows)


def _merge_filter_group(
    id_bits: int, range_bits: int, filters: pa.Table
) -> tuple[KeySpace, KeyCounts]:
    key_space = KeySpace(filters["size"][0].as_py(), id_bits)
    shard_filters = list(
        map(
            QuotientFilter,
            *(filters[name].to_pylist() for name in QuotientFilter._fields),
        )
    )
    return key_space, merge_filters(
        shard_filters,
        filters["key_range"][0].as_py(),
        _remaining_key_bits(key_space, range_bits),
    )


def _merge_and_split_filters(
    id_bits: int, range_bits: int, step: int, filters: pa.Table
) -> Columns:
    (key_space, key_counts), shard = (
        _merge_filter_group(id_bits, range_bits, filters),
        filters["shard"][0].as_py() >> step,
    )
    split_filters = build_range_filters(
        key_counts, _remaining_key_bits(key_space, range_bits + step)
    )
    return _rows_to_columns(
        [
            (key_space.size, key_range, shard, *range_filter)
            for key_range, range_filter in split_filters
        ]
    )


def _merge_and_extract_phrases(
    id_bits: int, range_bits: int, min_count: int, filters: pa.Table
) -> Columns:
    key_space, key_counts = _merge_filter_group(id_bits, range_bits, filters)
    frequent = key_counts.only(key_counts.counts >= min_count)
    ids = pa.FixedSizeListArray.from_arrays(
        key_space.ids(frequent).ravel(), key_space.size
    )
    return {
        "ids": ids.cast(pa.list_(pa.int64())),
        "f": frequent.counts.astype(np.int64),
    }


def _remaining_key_bits(key_space: KeySpace, range_bits: int) -> int:
    return max(key_space.bits - range_bits, 0)


def _rows_to_columns(rows: Sequence[tuple]) -> Columns:
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate((*_FILTER_KEY_COLUMNS, *QuotientFilter._fields))
    }
