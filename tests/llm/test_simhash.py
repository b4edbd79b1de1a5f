from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tapehouse.llm import plans
from tapehouse.llm.bit_slices import find_pairs_within_radius
from tapehouse.llm.components import EDGE_SCHEMA, connect
from tapehouse.llm.simhash import (
    SimHashConfig,
    _assign_tiles,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tapehouse.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_connected_components(
    fingerprints: np.ndarray, labels: np.ndarray, radius: int = 4
) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng, values = random.Random(5), [0, (1 << 64) - 1]
    while len(values) < count:
        neighbour = rng.choice(values[-40:]) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        values.append(rng.getrandbits(64) if rng.random() < 0.05 else neighbour)
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "A b\tC", "a b c d e", "É é\u00a0x y z w", "a " * 70_000],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 4) % (1 << 64) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    values = np.tile(make_clustered_fingerprints(150), 2)
    starts, ends = np.sort(
        np.random.default_rng(radius).integers(len(values) + 1, size=(2, len(values))),
        axis=0,
    )
    actual = [
        pair
        for batch in find_pairs_within_radius(values, starts, ends, radius)
        for pair in zip(*batch, strict=True)
    ]
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert actual == [
        (i, j)
        for i in range(len(values))
        for j in range(starts[i], ends[i])
        if distances[i, j] <= radius
    ]


def test_bucket_tiling_preserves_connected_components(spark):
    values = make_clustered_fingerprints(600)
    config = SimHashConfig(tile_side=4)
    fingerprints_df = create_literal_df(spark, zip(values.tolist()), "fingerprint long")
    with simulate_cluster(spark):
        actual = link_fingerprints(fingerprints_df, config).collect()
    roots = reference_connected_components(values, values)
    assert sorted(map(tuple, actual)) == [
        pair for pair in zip(values, roots, strict=True) if pair[0] != pair[1]
    ]


def test_skewed_bucket_is_split_into_small_tiles(spark):
    skewed_df = create_literal_df(
        spark,
        [(1 << a | 1 << b,) for a in range(63) for b in range(a)],
        "fingerprint long",
    )
    tile_counts_df = (
        _assign_tiles(skewed_df, SimHashConfig(tile_side=100))
        .groupBy("bucket", "low_part", "high_part")
        .count()
    )
    assert tile_counts_df.agg({"count": "max"}).first()[0] < 300


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(node, 1000) for node in range(1001, 1500)] + [(1499, 999)]
    with simulate_cluster(spark):
        actual = connect(
            create_literal_df(spark, edges, EDGE_SCHEMA), links_at_once=20
        ).collect()
    assert sorted(map(tuple, actual)) == [(n, 0) for n in range(1, 200)] + [
        (n, 999) for n in range(1000, 1500)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = find_near_duplicate_groups(make_edge_case_documents(spark)).collect()
    components = [1, 1, 1, 4, 5, -7, -7, 6, None, -7]
    assert Counter(
        (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in rows
    ) == Counter(
        (row[0], reference_fingerprint(row[1]), component)
        for row, component in zip(EDGE_CASE_ROWS, components, strict=True)
    )
    deduplicated_df = drop_near_duplicates(
        make_edge_case_documents(spark).union(make_edge_case_documents(spark))
    )
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    assert Counter((row.doc_id, row.key) for row in deduplicated_df.collect()) == {
        (n, "mine"): 1 for n in components
    }
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_sample_groups_match_all_pairs_comparison(spark, sample):
    texts = collect_by_id(plans.read_table(spark, sample, "documents"), "text")
    fingerprints = np.array(list(map(reference_fingerprint, texts.values())), np.uint64)
    components = reference_connected_components(fingerprints, np.array(list(texts)))
    expected = {
        doc_id: (f"{value:016x}", component)
        for doc_id, value, component in zip(
            texts, fingerprints, components, strict=True
        )
    }
    assert len(set(components)) < len(set(fingerprints))
    assert (
        collect_by_id(
            plans.simhash_groups(spark, sample), "fingerprint", "component_id"
        )
        == expected
    )
