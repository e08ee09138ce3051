import random
from collections import Counter

import pytest

from saleslake.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    deduplicate_substrings,
    remove_duplicate_substrings,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    assert_extra_columns_intact,
    documents,
    generate_text,
    words,
)


def brute_force_substring_dedup(rows: Rows, window: int) -> list[tuple]:
    def get_ngrams(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words(text)))
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [i for i, ngram in enumerate(get_ngrams(tokens)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_tokens = [token for i, token in enumerate(tokens) if i not in removed]
        results.append(
            (doc_id, remaining_tokens, len(tokens), len(removed), sorted(removed))
        )
    return results


def assert_matches_brute_force(spark, rows: Rows, window: int) -> None:
    actual = [
        (
            row.doc_id,
            words(row.text),
            row.n_words,
            row.n_removed,
            [i for start, end in row.spans for i in range(start, end)],
        )
        for row in deduplicate_substrings(documents(spark, rows), window).collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_window_length_duplicate_at_every_alignment(spark):
    rng, texts = random.Random(1), []
    for offset_a in range(21):
        for offset_b in range(21):
            for length in (34, 35):
                passage = generate_text(rng, length, 10**9)
                texts += [f"{generate_text(rng, offset_a, 10**9)} {passage}"]
                texts += [
                    f"{generate_text(rng, offset_b, 10**9)} {passage} {generate_text(rng, offset_a, 10**9)}"
                ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


@pytest.mark.parametrize("window", [1, 5, 12, 35])
def test_handles_edge_cases_chance_matches_and_long_text(spark, window):
    rng = random.Random(window)
    shared = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randrange(80), vocabulary=2) for _ in range(40)]
    texts += [
        f"{generate_text(rng, n)}\n{shared}\t{generate_text(rng, 9)}" for n in range(30)
    ]
    texts += ["la " * 36, "li " * 35, f"{generate_text(rng, 60_000)} {shared}"]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], window)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a\tb  x y z\nc \n"),
        (2, "d\n\nx y z"),
        (3, " clean\n text "),
        (4, None),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows), window=3)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, " a\tb  c \n"), (2, "d\n\n"), (3, " clean\n text "), (4, None)],
    )
    assert_extra_columns_intact(result_df)


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
