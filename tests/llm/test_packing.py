from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import plans
from tapehouse.llm.packing import PackingRules, find_min_cost_cuts, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def unpack_documents(pieces: list) -> list[tuple]:
    """Reassemble packed pieces into (doc_id, token IDs) pairs, preserving order."""
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            *documents[-1][:2],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(token_count == len(token_ids) for _, token_count, token_ids in documents)
    return [(doc_id, token_ids) for doc_id, _, token_ids in documents]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cut_cost_matches_brute_force_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts):
        fits = all(end - start <= 10 for start, end in pairwise(cuts))
        return (
            sum(
                10 - (end - start) + penalties[positions.index(end)]
                for start, end in pairwise(cuts)
            )
            if fits
            else 1e9
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for size in range(len(positions))
        for inner_cuts in combinations(positions[1:-1], size)
    )
    assert compute_cost(find_min_cost_cuts(positions, penalties, 10)) == min(
        map(compute_cost, candidates)
    )


def test_packing_preserves_document_order_regardless_of_partitioning(
    spark, vocabulary, tokenizer
):
    texts = [generate_text(doc_id, 5 + doc_id * 7 % 200) for doc_id in range(150)] + [
        "no end in sight " * 200
    ]
    rules = PackingRules(length=128, shard_bytes=20_000, block_tokens=3_000)
    pieces = collect_sorted_pieces(
        pack_documents(make_documents(spark, texts), vocabulary, rules)
    )

    assert unpack_documents(pieces) == [
        (doc_id, [*tokenizer.encode(text).ids, 1]) for doc_id, text in enumerate(texts)
    ]
    assert max(get_sequence_lengths(pieces)) <= 128
    assert len({piece.sequence_id >> 40 for piece in pieces}) > 2
    with simulate_cluster(spark):
        assert (
            collect_sorted_pieces(
                pack_documents(
                    make_documents(spark, texts).repartition(5), vocabulary, rules
                )
            )
            == pieces
        )


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(
    spark, vocabulary, tokenizer
):
    sentence = "One two three four five six seven eight nine."
    texts = [" ".join([sentence] * count) for count in (3, 3, 7)]
    pieces = collect_sorted_pieces(
        pack_documents(
            make_documents(spark, texts), vocabulary, PackingRules(length=45)
        )
    )
    assert [(piece.doc_id, piece.sequence_id) for piece in pieces] == [
        (0, 0),
        (1, 1),
        (2, 2),
        (2, 3),
    ]
    assert tokenizer.decode(np.frombuffer(pieces[2].ids, "<u4").tolist()).endswith(
        "nine."
    )


def test_packs_all_edge_case_rows(spark, vocabulary, tokenizer):
    pieces = collect_sorted_pieces(
        pack_documents(
            make_edge_case_documents(spark),
            vocabulary,
            PackingRules(shard_bytes=100_000),
        )
    )
    actual = unpack_documents(pieces)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1])
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == [None, -7, 1, 2, 3, 4, 5, 6, 6, 6]
    assert max(get_sequence_lengths(pieces)) <= 2048
    assert pack_documents(make_documents(spark, []), vocabulary).count() == 0


def test_packs_entire_sample_with_low_padding(spark, sample, tokenizer):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    token_ids = {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(
            table["doc_id"], tokenizer.encode_batch(table["text"]), strict=True
        )
    }
    pieces = collect_sorted_pieces(plans.packed_pieces(spark, sample))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.98 * 2048 * len(lengths)
    )
