"""Near-duplicate detection using SimHash fingerprints, compared in bit-sliced blocks.

The search is exact. The 64 bits are split into ``radius + 2`` bands, so two fingerprints within the Hamming radius
match on at least two bands and share that band pair's bucket (Manku, Jain and Das Sarma, 2007). Fingerprints are
deduplicated first, oversized buckets are split into tiles across tasks, and each task emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapehouse.llm.batches import (
    Columns,
    annotate,
    find_group_starts,
    map_batches,
    lengths_to_offsets,
    rebatch_by_group,
)
from tapehouse.llm.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from tapehouse.llm.components import EDGE_SCHEMA, UnionFind, connect
from tapehouse.llm.frames import row_key, unique_column_name
from tapehouse.llm.skew import (
    explode_salt_mask,
    hash_salt,
    collect_salt_mask,
    with_group_total,
)
from tapehouse.session import materialize_to_table

HASH_SEED = 42
_SHARED_BANDS = 2
_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 17
_TILE_KEY = ("bucket", "low_part", "high_part")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and tile side length."""

    shingle_words: int = 4
    radius: int = 4
    tile_side: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_side) < 1
            or not 0 <= self.radius <= BITS - _SHARED_BANDS
        ):
            raise ValueError("sizes must be positive, and the radius from 0 to 62")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text shorter than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, shift, None) for shift in range(shingle_size)), strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within the Hamming radius are linked, and ``component_id`` is the minimum id in the connected component.

    Text that is null or has no words gets fingerprint 0 and is linked like any other. Long texts are not truncated.
    Duplicate rows are preserved, and sharing an id does not link rows. Null ids are skipped, so ``component_id`` is
    null only if every id in the group is null. Empty input gives empty output. Other columns are ignored.
    """
    members = _assign_groups(docs, config)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept, with null ids ordered last. Ties are broken by row hashes.
    """
    duplicates = _assign_groups(docs, config).where(F.col("key") != F.col("leader"))
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    duplicate_keys = materialize_to_table(
        duplicates.select(F.col("key").alias(key_col)), "near-duplicates"
    )
    representatives = docs.withColumn(key_col, row_key()).join(
        duplicate_keys, key_col, "left_anti"
    )
    # Spark also applies this window limit in each task before the shuffle, so heavily duplicated rows do not cause skew.
    row_hash = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    return (
        representatives.withColumn(rank_col, row_hash)
        .withColumn(rank_col, row_number)
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def link_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Map each distinct ``fingerprint`` (as ``node``) to its component's minimum (``root``), omitting self-links."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_spanning_edges(tiles, config.radius)
            for tiles in rebatch_by_group(batches, _TILE_KEY, _ROW_BATCH_SIZE)
        )

    tiles = (
        _assign_tiles(fingerprints, config)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "part")
    )
    return connect(map_batches(tiles, compare_tiles, EDGE_SCHEMA))


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``leader``."""

    def hash_texts(texts: pa.StringArray) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, config.shingle_words)
                for text in texts.cast("binary").to_pylist()
            ]
        }

    hashed = annotate(
        docs.select(row_key().alias("key"), "text"), hash_texts, "fingerprint long"
    )
    salted = materialize_to_table(hashed.drop("text"), "fingerprints").withColumn(
        "salt", hash_salt("key")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    aggregated = salted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("best"), collect_salt_mask(F.col("salt")).alias("salts")
    )
    distinct = materialize_to_table(aggregated, "distinct-fingerprints")

    roots = link_fingerprints(distinct, config).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_leaders = with_group_total(
        with_roots,
        "root",
        F.min("best")["key"].alias("leader"),
        spread_by="fingerprint",
    )
    return salted.join(
        with_leaders.select(
            "fingerprint", "leader", explode_salt_mask("salts").alias("salt")
        ),
        ["fingerprint", "salt"],
    )


def _bucket_masks(radius: int) -> list[int]:
    """Return the bitmask for each pair of bands as a signed integer."""
    n_bands = radius + _SHARED_BANDS
    bands = [
        sum(1 << bit for bit in range(band, BITS, n_bands)) for band in range(n_bands)
    ]
    return (
        np.array([sum(pair) for pair in combinations(bands, _SHARED_BANDS)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each fingerprint to its buckets. Oversized buckets are split into parts, with one tile per pair of parts."""
    masks = [F.lit(mask).cast("long") for mask in _bucket_masks(config.radius)]
    buckets = F.array(
        *(F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    salted = fingerprints.select("fingerprint", hash_salt("fingerprint").alias("salt"))
    bucketed = salted.withColumn("bucket", F.explode(buckets))
    oversized = (
        bucketed.groupBy("bucket")
        .agg(
            F.ceil(F.count("*") / config.tile_side).alias("parts"),
            collect_salt_mask(F.col("salt")).alias("salts"),
        )
        .where(F.col("parts") > 1)
        .select(
            "bucket",
            F.col("parts").cast("int"),
            explode_salt_mask("salts").alias("salt"),
        )
    )
    n_parts = F.coalesce("parts", F.lit(1))
    paired = bucketed.join(
        materialize_to_table(oversized, "crowded-buckets"), ["bucket", "salt"], "left"
    ).select(
        "bucket",
        "fingerprint",
        F.pmod(F.hash("fingerprint"), n_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"),
    )
    tile_columns = {
        "low_part": F.least("part", "other"),
        "high_part": F.greatest("part", "other"),
    }
    return paired.withColumns(tile_columns).drop("other")


def _find_spanning_edges(tiles: pa.Table, radius: int) -> Columns:
    """Return spanning forest edges by comparing the low and high parts (possibly the same) of all tiles at once."""
    sizes = np.diff(find_group_starts(tiles, _TILE_KEY), append=len(tiles))
    tiles, sizes = tiles.filter(np.repeat(sizes > 1, sizes)), sizes[sizes > 1]
    fingerprints, part, low, high = (
        tiles[name].to_numpy() for name in ("fingerprint", "part", *_TILE_KEY[1:])
    )

    offsets = lengths_to_offsets(sizes)
    high_starts = offsets[:-1] + np.diff(lengths_to_offsets(part != high)[offsets])
    candidate_starts = np.maximum(
        np.repeat(high_starts, sizes), np.arange(len(tiles)) + 1
    )
    candidate_ends = np.where(
        part == low, np.repeat(offsets[1:], sizes), candidate_starts
    )

    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    forest = UnionFind(nodes)
    for left, right in find_pairs_within_radius(
        fingerprints, candidate_starts, candidate_ends, radius
    ):
        forest.unite(node_indices[left], node_indices[right])
    return forest.links()
