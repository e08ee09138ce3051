import random
from collections import Counter

from pyspark.sql.functions import avg, col, raise_error

from saleslake.llm.columns import split_on_whitespace
from saleslake.llm.quality_rules import (
    BASE_RULES,
    STYLE_RULES,
    Cascade,
    Rule,
    filter_by_quality,
    quality_report,
    rejection_order,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    documents,
    generate_text,
    words,
)

CLEAN_TEXT = " ".join(f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60))

# Synthetic texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": "just five words stand here",
    "repeated_runs": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "word_length": CLEAN_TEXT.replace("word", "word" * 5),
    "few_letters": CLEAN_TEXT.replace(" ", " 12.5 "),
    "capitals": CLEAN_TEXT.upper(),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "duplicate_lines": CLEAN_TEXT + "\nhome\nback" * 4,
    "bullet_lines": "• " + CLEAN_TEXT.replace(" ", "\n• "),
    "unfinished_lines": CLEAN_TEXT.replace(" ", "...\n"),
}


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randrange(70), vocabulary=2) for _ in range(100)]
    texts += [
        "".join(rng.choices(["a", "#", " ", "\n", "\r", "é<"], k=60)) for _ in range(50)
    ]
    texts += [generate_text(rng, 100_000, vocabulary=6), "la " * 9, "la " * 8]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    report_df = quality_report(documents(spark, rows))
    assert_same_rows(
        report_df.drop("kept", "broken_rule"),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert report_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not any(
        node in get_query_plan(report_df)
        for node in ("EvalPython", "Arrow", "Exchange")
    )


def test_each_rule_rejects_violating_text_and_accepts_clean_text(spark):
    rules = BASE_RULES + STYLE_RULES
    texts_df = spark.createDataFrame(
        [*LOW_QUALITY_TEXTS.items(), ("clean", CLEAN_TEXT)], "kind string, text string"
    )
    rejection_cols = [
        rule.rejects(col("text"), split_on_whitespace("text")).alias(rule.name)
        for rule in rules
    ]
    by_kind = {
        row.kind: row for row in texts_df.select("kind", *rejection_cols).collect()
    }
    assert all(
        by_kind[rule.name][rule.name] and not by_kind["clean"][rule.name]
        for rule in rules
    )


def test_filter_preserves_all_columns_of_passing_rows(spark):
    filtered_df = filter_by_quality(
        documents(
            spark,
            [*enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]), *EDGE_CASE_ROWS],
        )
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), [(0, CLEAN_TEXT)])
    assert_extra_columns_intact(filtered_df)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert rejection_order([2, 1, 4], outcome_counts) == [1, 2, 0]
    assert rejection_order([2, 1, 4], {}) == [1, 0, 2]


def test_cheaper_rule_runs_first_when_rejection_rates_are_equal(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, enumerate([f"{generate_text(rng, 500)} " * 4, "short"] * 50)
    )
    cascade = Cascade.fit(docs_df, BASE_RULES[::-1])
    assert [rule.name for rule in cascade.rules] == ["too_few_words", "repeated_runs"]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("failing", lambda text, _: raise_error(text).cast("boolean"))
    broken_rule = Cascade([BASE_RULES[0], raising_rule]).broken_rule(
        col("text"), split_on_whitespace("text")
    )
    assert (
        documents(spark, [(1, "short")]).select(broken_rule).first()[0]
        == "too_few_words"
    )


def test_accepts_high_quality_samples_and_rejects_low_quality_samples(spark, sample):
    report_df = quality_report(spark.read.parquet(f"{sample}/documents.parquet"))
    labelled_df = report_df.filter("n_words >= 20").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05


def test_handles_empty_input(spark):
    assert quality_report(documents(spark, [])).collect() == []
