import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from saleslake.llm import line_dedup
from saleslake.llm.columns import keyed
from saleslake.llm.line_dedup import deduplicate_lines, remove_duplicate_lines
from saleslake.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    assert_extra_columns_intact,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def brute_force_line_dedup(rows: Rows, threshold: str) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen: list[set[str]] = []
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, word_set in enumerate(set(words(line)) for line in lines):
            if word_set and any(
                denominator * len(word_set & prev) >= numerator * len(word_set | prev)
                for prev in seen
            ):
                removed.append(index)
            seen.append(word_set)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            removed,
        )
    return [results[row] for row in rows]


def corpus() -> Rows:
    """Build documents from line clusters of varied lengths, with similarities around the threshold."""
    rng, lines = random.Random(10), []
    for length in (1, 2, 4, 5, 9, 10, 20, 63, 64, 130, 700):
        cluster = [generate_text(rng, length)]
        for _ in range(25):
            edited = apply_random_edits(
                rng, rng.choice(cluster), rng.randrange(length // 5 + 2)
            ).split(" ")
            cluster.append(" ".join(edited[rng.randrange(len(edited) // 6 + 1) :]))
        lines += cluster
    lines += [
        generate_text(rng, rng.randrange(12), vocabulary=14).replace("3 ", "3\t")
        for _ in range(200)
    ]
    lines += [
        long_line := generate_text(rng, 30_000, 10**6),
        apply_random_edits(rng, long_line, 2500),
    ]
    rng.shuffle(lines)
    return [*((n, "\n".join(lines[n::70])) for n in range(70)), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("threshold", "rarity_bits"), [("0.8", 14), ("0.5", 2)])
def test_filtered_similarity_join_matches_brute_force(spark, threshold, rarity_bits):
    result_df = deduplicate_lines(
        documents(spark, corpus()), float(threshold), rarity_bits
    )
    assert_same_rows(result_df, brute_force_line_dedup(corpus(), threshold))


def test_large_cluster_is_deduplicated_without_comparing_all_pairs(spark, monkeypatch):
    original_verify = line_dedup._SimilarityJoin._verified
    pair_counts = []

    def verify_spy(join, pairs_df, lines_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df, lines_df)

    monkeypatch.setattr(line_dedup._SimilarityJoin, "_verified", verify_spy)
    template = generate_text(random.Random(1), 20)
    cluster_df = documents(
        spark, [(n, f"{template} visitor{n}") for n in range(12_000)]
    )
    deduped_df = deduplicate_lines(cluster_df, rarity_bits=16).filter("text != ''")
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(pair_counts) < 12_000


def test_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    rows = [
        (2, "a b c d e\n\n\nx y z\r\n"),
        (1, "d c b a a\nx y z w"),
        (3, "e d c b a"),
        (4, None),
    ]
    result_df = remove_duplicate_lines(documents(spark, rows), rarity_bits=4)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [rows[1], (2, "\n\nx y z\r\n"), (3, ""), (4, None)],
    )
    assert_extra_columns_intact(result_df)


def test_words_are_hashed_in_one_pass_and_counted_with_one_task_per_core(spark):
    hashed_df = line_dedup._hash_distinct_lines(
        keyed(documents(spark, [(1, "a b a\n \na c\na d\na c")]))
    )
    assert get_query_plan(hashed_df).count("transform(") == 1
    levels_df = line_dedup._frequency_levels(materialize(hashed_df), 10)
    n_tasks = re.findall(
        r"Coalesce\nInput .*\nArguments: (\d+)", get_query_plan(levels_df)
    )
    assert n_tasks == [str(spark.sparkContext.defaultParallelism)]
    assert sorted(levels_df.first().levels) == [0] * 1020 + [4, 4, 4, 8]


def test_hash_collisions_do_not_merge_distinct_words(spark):
    by_hash = (
        spark.range(300_000)
        .selectExpr("md5(string(id)) AS word")
        .groupBy(F.hash("word"))
    )
    word_a, word_b = (
        by_hash.agg(collect_list("word").alias("all"))
        .filter("size(all) = 2")
        .first()
        .all
    )
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        " \t",
        " \t",
    ]
    rows = list(enumerate(texts))
    result_df = deduplicate_lines(documents(spark, rows), rarity_bits=10)
    assert_same_rows(result_df, brute_force_line_dedup(rows, "0.8"))


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, []), rarity_bits=4).collect() == []
