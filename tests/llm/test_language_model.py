import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from saleslake.llm.language_model import LanguageModelConfig, score_documents
from saleslake.llm.recurrent import EOS_ID, Network, NetworkShape
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    words,
)

SHAPE = NetworkShape(embedding=5, hidden=8, n_classes=4, class_size=5)
SMALL_SETTINGS = LanguageModelConfig(SHAPE, max_common_words=30)


@pytest.fixture
def network() -> Network:
    return Network(SHAPE, np.random.default_rng(1).normal(0, 0.4, SHAPE.n_parameters))


def reference_log_likelihood(network: Network, token_ids: np.ndarray) -> float:
    """Compute the log likelihood of one token sequence directly from the model definition."""
    state = np.zeros(SHAPE.hidden)
    previous_id = EOS_ID
    total = 0.0
    for token_id in token_ids:
        input_proj = np.split(
            network.from_input @ [*network.embeddings[previous_id], 1], 3
        )
        state_proj = np.split(network.from_state @ state, 3)
        update, reset = [
            1 / (1 + np.exp(-input_proj[n] - state_proj[n])) for n in (0, 1)
        ]
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(token_id, SHAPE.class_size)
        for weights, target in (
            (network.to_class, class_id),
            (network.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(weights @ [*state, 1])
            total += math.log(exp_logits[target] / exp_logits.sum())
        previous_id = token_id
    return total


def generate_token_sequences(lengths: list[int]) -> list[np.ndarray]:
    rng = np.random.default_rng(2)
    return [np.append(rng.integers(1, SHAPE.n_symbols, n - 1), EOS_ID) for n in lengths]


def test_hidden_state_is_carried_through_full_sequences(network):
    lengths = [3, 1, 9000, 40, 40]
    sequences = generate_token_sequences(lengths)
    scores = network.log_likelihoods(np.concatenate(sequences), np.array(lengths))
    assert scores == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


def test_backpropagation_matches_finite_differences(network):
    lengths = np.array([4, 2, 6, 1, 5])
    token_ids = np.concatenate(generate_token_sequences(lengths))
    inputs = np.roll(token_ids, 1).reshape(3, 6).T
    targets = token_ids.reshape(3, 6).T

    def loss(delta: np.ndarray) -> float:
        return (
            -Network(SHAPE, network.vector + delta)
            .log_likelihoods(token_ids, lengths)
            .sum()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(SHAPE.n_parameters) * 1e-6
    ]
    gradient, _ = network.gradient(inputs, targets, np.zeros((SHAPE.hidden, 3)))
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_counts_are_exact_for_common_rare_and_unknown_words(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 20, 9).upper()} {generate_text(rng, 20, 2000)}"
        for _ in range(60)
    ]
    rows = [*enumerate([*texts, generate_text(rng, 30_000, 500)]), *EDGE_CASE_ROWS]
    tokenized = [
        (n, (n or 0) % 4 == 1, [*words(lower_ascii(text)), None]) for n, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized
    ]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 4 == 1, SMALL_SETTINGS
    )
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_model_learns_word_order_and_yields_valid_probabilities(spark):
    rng = random.Random(4)
    cycle = "a b c d e f g h".split()
    train_rows = [
        (n, " ".join(cycle * rng.randint(1, 9)) + f" w{n % 50}") for n in range(1000)
    ]
    single_words = [*cycle, *[f"w{n}" for n in range(50)], "", "unseen"]
    train_rows += [(n, rng.choice(single_words[:-1])) for n in range(1000, 4000)]
    eval_rows = [(-1, " ".join(cycle * 5)), (-2, " ".join(cycle[::-1] * 5))]
    eval_rows += [(-3, word) for word in single_words]
    scored_df = score_documents(
        documents(spark, train_rows + eval_rows), col("doc_id") < 0, SMALL_SETTINGS
    )
    ordered, reversed_order, *single_word_rows = (
        scored_df.filter("held_out").orderBy(desc("doc_id")).collect()
    )
    assert (
        ordered.score > ordered.base_score / 2
        and reversed_order.score < ordered.base_score
    )
    assert 0.5 < sum(10**row.score for row in single_word_rows) < 1


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), SMALL_SETTINGS
    )
    assert_same_rows(
        scored_df, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert (
        score_documents(documents(spark, []), lit(False), SMALL_SETTINGS).collect()
        == []
    )
