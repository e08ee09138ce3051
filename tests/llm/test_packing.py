import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from saleslake.llm.configuration_lp import (
    best_configurations,
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from saleslake.llm.packing import pack, tokenize_into_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_fuzz_texts,
)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_contiguous_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_pieces_match_tokenizer_ids_and_only_first_piece_is_partial(spark):
    rng, capacity = random.Random(2), 16
    texts = [
        *generate_fuzz_texts(rng, 500),
        generate_text(rng, 20_000),
        "<|endoftext|>",
    ]
    rows = [
        *enumerate([*texts, *[" the" * n for n in (14, 15, 16, 31, 32)]]),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    assert_same_rows(
        tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(), capacity, 2),
        expected,
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 16, 2
        )


def test_packs_every_row_without_overlap(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 100), f"s{n}", "old") for n in range(2000)] + [
        (30, None, "old")
    ] * 1000
    packed_df = pack(
        spark.createDataFrame(rows, "length int, serial string, offset string"), 100
    )
    pieces = packed_df.collect()
    assert packed_df.columns == ["length", "serial", "sequence_id", "offset"]
    assert Counter(piece[:2] for piece in pieces) == Counter(row[:2] for row in rows)
    lower_bound = solve_relaxation(np.bincount([row[0] for row in rows])).lower_bound
    assert lower_bound <= count_contiguous_sequences(pieces, 100) < 1.005 * lower_bound


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), 16, 2), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (5,), (17,), (None,)], "length long"), 16)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert best_fit_decreasing(histogram).total() == 11 * 10**9
    assert plan_sequences(histogram).total() == pytest.approx(9 * 10**9, rel=1e-6)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("seed", range(12))
def test_plans_are_exact_covers_close_to_lower_bound(seed):
    rng = np.random.default_rng(seed)
    min_length = rng.integers(1, 40)
    spread = rng.integers(2, 60)
    lengths = rng.integers(min_length, min_length + spread, 10 ** (seed % 4 + 1))
    histogram = np.bincount(lengths, minlength=101)
    plan = plan_sequences(histogram)
    lower_bound = solve_relaxation(histogram).lower_bound
    assert all(sum(configuration) <= 100 for configuration in plan)
    assert sorted(
        n for configuration in plan.elements() for n in configuration
    ) == sorted(lengths)
    assert (
        lower_bound - 1e-6
        <= plan.total()
        <= min(1.01 * lower_bound + 2, best_fit_decreasing(histogram).total())
    )


def test_knapsack_finds_highest_value_configurations():
    prices = np.array([0, 0, 0, 0.3, 0.45, 0, 0, 0.6, 0, 0, 0])
    assert best_configurations(prices, [3, 4, 7]) == (
        pytest.approx(1.05),
        [(4, 3, 3), (4, 3, 3), (7, 3)],
    )
