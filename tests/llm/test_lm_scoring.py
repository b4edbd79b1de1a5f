from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapehouse.llm import plans
from tapehouse.llm.attention import Architecture, AttentionNetwork, ContextWindows
from tapehouse.llm.averaging import train_and_average_weights
from tapehouse.llm.lm_scoring import (
    AttentionModel,
    SymbolTable,
    id_type,
    score_documents,
    train_attention_model,
    with_subword_ids,
)
from tapehouse.llm.tree_softmax import Tree
from tapehouse.llm.unigram import compute_unigram_scores
from tapehouse.session import materialize_to_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)

TINY_ARCHITECTURE = Architecture(width=4, context=6, stride=4, pair_bits=3, arity=3)
COUNTS = np.array([9, 1, 4, 4, 2, 1, 30, 7])


def make_random_network(
    tree: Tree, architecture: Architecture = TINY_ARCHITECTURE
) -> AttentionNetwork:
    initial_weights = AttentionNetwork(architecture, tree).weights
    return AttentionNetwork(
        architecture,
        tree,
        initial_weights
        + np.random.default_rng(3).uniform(-0.9, 0.9, len(initial_weights)),
    )


def softmax(log2_scores: np.ndarray) -> np.ndarray:
    return 2**log2_scores / (2**log2_scores).sum()


def reference_probability(
    network: AttentionNetwork, tree: Tree, inputs: list[int], target: int
) -> float:
    """Compute the probability of a target symbol given its context, without batching, masking or blocking."""
    token_emb, bigram_emb, position_emb, w_query, w_value, w_output = (
        network.layers.values()
    )
    bigram_keys = [
        (prev_symbol + 1) * 2**16 + symbol
        for prev_symbol, symbol in pairwise([-1, *inputs])
    ]
    bigram_buckets = [
        key * 2654435761 % 2**32 // 2 ** (32 - TINY_ARCHITECTURE.pair_bits)
        for key in bigram_keys
    ]
    embedded = (
        token_emb[inputs] + bigram_emb[bigram_buckets] + position_emb[: len(inputs)]
    )
    hidden = np.tanh(
        embedded[-1]
        + softmax(embedded @ (embedded[-1] @ w_query) / TINY_ARCHITECTURE.width)
        @ embedded
        @ w_value
    )
    probability, tree_index = 1.0, target
    while tree.above[tree_index] >= 0:
        node, child = divmod(tree.above[tree_index], TINY_ARCHITECTURE.arity)
        probability *= softmax(np.r_[hidden[:-1], 1] @ w_output[node])[child]
        tree_index = len(token_emb) + node
    return probability


@pytest.mark.parametrize("stride", [1, 4, 6])
def test_windows_count_every_token_exactly_once(stride):
    offsets = np.cumsum([0, 1, 5, 6, 7, 10, 11, 40])
    windows = ContextWindows(offsets, 6, stride)
    assert windows.cut(np.arange(offsets[-1]))[windows.counted()].tolist() == list(
        range(offsets[-1])
    )


def test_frequent_symbols_have_shortest_tree_paths():
    assert Tree.from_counts(np.array([8, 1, 4, 2, 1]), arity=2).depths.tolist() == [
        1,
        4,
        2,
        3,
        4,
    ]
    assert Tree.from_counts(COUNTS, arity=3).depths.tolist() == [1, 4, 3, 2, 3, 4, 1, 2]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tree = Tree.from_counts(COUNTS, TINY_ARCHITECTURE.arity)
    network = make_random_network(tree)
    batch = (*rng.integers(len(COUNTS), size=(2, 9, 6)), rng.random((9, 6)) < 0.8)

    def loss(delta: np.ndarray) -> float:
        return -AttentionNetwork(
            TINY_ARCHITECTURE, tree, network.weights + delta
        ).log10_probabilities(*batch).sum() / math.log10(2)

    actual = AttentionNetwork(TINY_ARCHITECTURE, tree, np.zeros_like(network.weights))
    for name, (rows, values) in network.gradient(*batch).items():
        actual.layers[name][rows] = values
    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in np.eye(len(network.weights)) * 1e-6
    ]
    np.testing.assert_allclose(actual.weights, expected, atol=1e-6)


@pytest.mark.parametrize("arity", [2, 3, 16])
@pytest.mark.parametrize("symbols", [1, 2, 3, 5, 16, 17, 64, 300])
def test_next_symbol_probabilities_sum_to_one(symbols, arity):
    architecture = replace(TINY_ARCHITECTURE, arity=arity)
    tree = Tree.from_counts(1 + np.arange(symbols) ** 2, arity)
    inputs = np.tile(np.arange(architecture.context) % symbols, (symbols, 1))
    targets = np.repeat(
        np.arange(symbols, dtype=id_type(symbols)), architecture.context
    ).reshape(inputs.shape)
    scores = make_random_network(tree, architecture).log10_probabilities(
        inputs, targets, np.ones(inputs.shape, bool)
    )
    np.testing.assert_allclose((10**scores).sum(axis=0), 1)


@pytest.mark.parametrize("counts", [[9, 0, 4, 4, 0, 1], [5, 1, 2], [0, 0]])
def test_untrained_model_uses_add_one_smoothing_with_shared_count_for_unseen_ids(
    counts,
):
    symbols = SymbolTable.from_counts(
        np.array(counts), documents=2, arity=TINY_ARCHITECTURE.arity
    )
    model = AttentionModel(
        TINY_ARCHITECTURE,
        symbols,
        AttentionNetwork(TINY_ARCHITECTURE, symbols.tree).weights,
    )
    eos_prob, *sequence_probs = 10 ** model.log10_probabilities(
        pa.array([b"", *(bytes([id_]) for id_ in range(len(counts)))])
    )
    smoothed = np.array(
        [3, *(count + 1 if count else 1 / counts.count(0) for count in counts)]
    )
    np.testing.assert_allclose(
        [eos_prob, *(np.array(sequence_probs) / eos_prob)],
        smoothed / smoothed.sum(),
        rtol=1e-5,
    )


def test_batched_window_scores_match_per_token_reference():
    symbols = SymbolTable.from_counts(
        np.array([9, 0, 4, 4, 0, 1]), documents=2, arity=TINY_ARCHITECTURE.arity
    )
    network = make_random_network(symbols.tree)
    sequences = [
        np.random.default_rng(size).integers(6, size=size, dtype=id_type(6))
        for size in (0, 1, 5, 6, 9, 10, 31)
    ]

    def reference_score(ids: np.ndarray) -> float:
        tokens = [SymbolTable.END, *symbols.of_id[ids].tolist(), SymbolTable.END]
        log_prob = 0.0
        for position, target in enumerate(tokens[1:]):
            start = (
                max(
                    math.ceil(
                        (position + 1 - TINY_ARCHITECTURE.context)
                        / TINY_ARCHITECTURE.stride
                    ),
                    0,
                )
                * TINY_ARCHITECTURE.stride
            )
            probability = reference_probability(
                network, symbols.tree, tokens[start : position + 1], target
            )
            log_prob += math.log10(
                probability / 2 if target == SymbolTable.UNSEEN else probability
            )
        return log_prob

    actual = AttentionModel(
        TINY_ARCHITECTURE, symbols, network.weights
    ).log10_probabilities(pa.array([ids.tobytes() for ids in sequences]))
    np.testing.assert_allclose(actual, list(map(reference_score, sequences)))


def test_context_disambiguates_rare_sibling_symbols():
    tree = Tree.from_counts(COUNTS, TINY_ARCHITECTURE.arity)
    assert (
        tree.above[1] // TINY_ARCHITECTURE.arity
        == tree.above[5] // TINY_ARCHITECTURE.arity
    )
    network = AttentionNetwork(TINY_ARCHITECTURE, tree)
    loss_mask = np.ones((2, 6), bool)
    inputs, targets = np.repeat([[[0], [6]], [[1], [5]]], 6, axis=2)
    for _ in range(100):
        network.learn(inputs, targets, loss_mask)
    assert 10 ** network.log10_probabilities(inputs, targets, loss_mask).min() > 0.9


def test_model_averaging_weights_replicas_by_example_count(spark):
    def add_mean_id(weights, batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        weights += sum(ids) / max(len(ids), 1)
        return len(ids)

    initial_weights = np.arange(2500, dtype=np.float32)
    np.testing.assert_allclose(
        train_and_average_weights(
            spark.range(0, 20, 1, 3).where("id < 9"), initial_weights, add_mean_id
        ),
        initial_weights + 4,
    )


def test_model_learns_context_beyond_previous_word(spark, vocabulary):
    def generate_story(seed: int, sounds: dict[str, str]) -> str:
        animals = random.Random(seed).choices([*sounds], k=300)
        return "".join(f" {animal} will always {sounds[animal]}" for animal in animals)

    correct_sounds = {"dogs": "bark", "birds": "sing"}
    swapped_sounds = {"dogs": "sing", "birds": "bark"}
    docs = make_documents(
        spark,
        [
            generate_story(-1, correct_sounds),
            generate_story(-1, swapped_sounds),
            *(generate_story(seed, correct_sounds) for seed in range(2, 1200)),
        ],
    )
    encoded_df = materialize_to_table(
        with_subword_ids(docs, vocabulary), "test"
    ).coalesce(2)
    model = train_attention_model(encoded_df.where("doc_id > 1"), vocabulary.size)
    scores = collect_by_id(
        score_documents(encoded_df.where("doc_id < 2"), model), "score"
    )
    assert scores[0] > scores[1] + 100


def test_trained_weights_are_independent_of_partitioning(spark, sample, vocabulary):
    encoded_df = materialize_to_table(
        with_subword_ids(plans.read_table(spark, sample, "documents"), vocabulary),
        "test",
    )
    few_partitions_model, many_partitions_model = (
        train_attention_model(encoded_df.repartition(n_partitions), vocabulary.size)
        for n_partitions in (4, 64)
    )
    np.testing.assert_array_equal(
        few_partitions_model.weights, many_partitions_model.weights
    )


def test_untrained_model_scores_every_edge_case_row(spark, vocabulary, tokenizer):
    encoded_df = with_subword_ids(make_edge_case_documents(spark), vocabulary)
    model = train_attention_model(encoded_df.limit(0), vocabulary.size)
    rows = score_documents(encoded_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.n_subwords == len(tokenizer.encode(row.text or "")) + 1
        and -1e7 < row.score < 0
        for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert score_documents(encoded_df.limit(0), model).count() == 0


@pytest.mark.parametrize("max_broadcast_bytes", [3_000, 1 << 27])
def test_unigram_baseline_matches_reference(spark, max_broadcast_bytes):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for doc_id, text, _, _ in EDGE_CASE_ROWS
        if doc_id not in (None, 4)
        for token in tokenize(text)
    )
    with simulate_cluster(spark):
        rows = compute_unigram_scores(
            make_edge_case_documents(spark), F.col("doc_id") != 4, max_broadcast_bytes
        ).collect()

    def compute_expected(text):
        score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1))
            for t in tokenize(text)
        )
        return (
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            round(score, 4),
        )

    total = counts.total()
    actual = Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in rows
    )
    assert actual == Counter(
        (doc_id, *compute_expected(text)) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )


def test_unigram_baseline_handles_empty_training_set_and_empty_input(spark):
    assert collect_by_id(
        compute_unigram_scores(make_documents(spark, ["a b"]), F.lit(False)),
        "n_known",
        "base_score",
    ) == {0: (0, 0.0)}
    assert compute_unigram_scores(make_documents(spark, []), F.lit(True)).count() == 0


def test_model_outperforms_subword_unigram_on_held_out_sample(spark, sample, tokenizer):
    scores = collect_by_id(
        plans.language_model_scores(spark, sample), "held_out", "score"
    )
    texts = collect_by_id(plans.read_table(spark, sample, "documents"), "text")
    held_out_ids = [doc_id for doc_id in texts if scores[doc_id][0]]
    counts = np.array(
        [
            *Counter(
                token
                for doc_id in held_out_ids
                for token in tokenizer.encode(texts[doc_id]).ids
            ).values()
        ]
    )
    assert sum(scores[doc_id][1] for doc_id in held_out_ids) > 0.9 * counts @ np.log10(
        counts / counts.sum()
    )


def test_model_outperforms_smoothed_bigram_on_held_out_sample(spark, sample, tokenizer):
    scores = collect_by_id(
        plans.language_model_scores(spark, sample), "held_out", "score"
    )
    train_bigrams = Counter()
    held_out_bigrams = Counter()
    for doc_id, text in collect_by_id(
        plans.read_table(spark, sample, "documents"), "text"
    ).items():
        (held_out_bigrams if scores[doc_id][0] else train_bigrams).update(
            pairwise([None, *tokenizer.encode(text or "").ids, None])
        )
    unigram_counts = Counter(token for _, token in train_bigrams.elements())
    successor_counts = Counter(prev_token for prev_token, _ in train_bigrams)
    smoothed_total = unigram_counts.total() + tokenizer.get_vocab_size() + 1

    def witten_bell(prev_token, token) -> float:
        n_successors = max(successor_counts[prev_token], 1)
        return (
            train_bigrams[prev_token, token]
            + n_successors * (unigram_counts[token] + 1) / smoothed_total
        ) / (unigram_counts[prev_token] + n_successors)

    bigram_score = sum(
        count * math.log10(witten_bell(*bigram))
        for bigram, count in held_out_bigrams.items()
    )
    assert (
        sum(score for is_held_out, score in scores.values() if is_held_out)
        > bigram_score
    )
