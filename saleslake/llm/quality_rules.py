"""Filter documents with a cascade of quality rules, using only Spark SQL expressions.

Evaluation short-circuits at the first rule a document fails. Rule order affects the cost and which
rule is reported, but never which documents are kept.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    reflect,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from saleslake.llm.columns import let, text_or_empty, split_on_whitespace

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named quality rule.

    ``rejects`` is a predicate on a non-null text and its words. A null result is treated as false.
    """

    name: str
    rejects: Callable[[Column, Column], Column]


def count_word_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def count_symbols(text: Column) -> Column:
    return _count_matches(text, r"[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    n_duplicates = let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )
    return n_duplicates.cast("long")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by any ``window``-word n-gram that is repeated within the text."""

    def build_ngrams(words: Column) -> Column:
        return transform(
            F.slice(words, 1, greatest(size(words) - window + 1, lit(0))),
            lambda first_word, i: concat_ws(
                " ", first_word, *[words[i + n] for n in range(1, window)]
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                get(sorted_ngrams, i - 1)["run"], get(sorted_ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        n_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(has_duplicates, n_repeated).otherwise(0)

    return let(let(words, build_ngrams), count_repeated_words).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_matches(text: Column, pattern: str) -> Column:
    return size(regexp_extract_all(text, lit(pattern), 0)).cast("long")


def _matching_fraction(items: Column, condition: Callable[..., Column]) -> Column:
    return try_divide(size(F.filter(items, condition)), size(items))


def _too_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words.cast("long")


def _line_pattern_predicate(
    pattern: str, max_fraction: float
) -> Callable[[Column, Column], Column]:
    return (
        lambda text, _: _matching_fraction(
            _non_blank_lines(text), lambda line: line.rlike(pattern)
        )
        > max_fraction
    )


BASE_RULES = (
    Rule("too_few_words", lambda _, words: size(words) < MIN_WORDS),
    Rule(
        "repeated_runs",
        lambda _, words: _too_repetitive(repeated_words(words), size(words)),
    ),
)

# Based on Rae et al., "Scaling language models" (2021), excluding the English-specific rules.
STYLE_RULES = (
    Rule("symbols", lambda text, words: count_symbols(text) > 0.1 * size(words)),
    Rule(
        "word_length",
        lambda _, words: ~try_divide(count_word_characters(words), size(words)).between(
            2, 15
        ),
    ),
    Rule(
        "few_letters",
        lambda _, words: _matching_fraction(words, lambda word: word.rlike(r"\p{L}"))
        < 0.8,
    ),
    Rule(
        "capitals",
        lambda text, words: _count_matches(text, r"\p{Lu}{2,}") > 0.5 * size(words),
    ),
    Rule(
        "stutter",
        lambda _, words: _matching_fraction(
            words, lambda word, i: word == get(words, i - 1)
        )
        > 0.3,
    ),
    Rule(
        "duplicate_lines",
        lambda text, _: duplicate_lines(text) > 0.5 * size(_non_blank_lines(text)),
    ),
    Rule("bullet_lines", _line_pattern_predicate(r"^\s*[-*•]", 0.9)),
    Rule("unfinished_lines", _line_pattern_predicate(r"(\.\.\.|…)\s*$", 0.3)),
)


@dataclass(frozen=True)
class Cascade:
    """A sequence of rules in evaluation order."""

    rules: Sequence[Rule]

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
    ) -> "Cascade":
        """Profile rules on about ``sample_rows`` random documents and order by rejections per cost."""
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = docs.select(text_or_empty()).sample(fraction, seed=0)
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

        def profile_rule(rule: Rule) -> Column:
            is_rejected = rule.rejects(col("text"), col("words")).eqNullSafe(True)
            return struct(
                nano_time.alias("start"),
                is_rejected.alias("rejects"),
                nano_time.alias("end"),
            )

        profiles = sample.withColumn("words", split_on_whitespace("text")).select(
            array(*map(profile_rule, rules)).alias("trials")
        )
        elapsed_nanos = [
            expr(f"sum(trials[{n}].end - trials[{n}].start)") for n in range(len(rules))
        ]
        outcomes = (
            profiles.groupBy(col("trials.rejects").alias("verdicts"))
            .agg(count("*").alias("documents"), array(*elapsed_nanos).alias("nanos"))
            .collect()
        )
        costs = [sum(row.nanos[n] for row in outcomes) for n in range(len(rules))]
        order = rejection_order(
            costs, {tuple(row.verdicts): row.documents for row in outcomes}
        )
        log.info(
            "Order of the quality rules: %s", ", ".join(rules[n].name for n in order)
        )
        return cls([rules[n] for n in order])

    def broken_rule(self, text: Column, words: Column) -> Column:
        """Return the name of the first rule that rejects the text, or null if all rules pass."""

        def find_first_failure(words: Column) -> Column:
            names = [when(rule.rejects(text, words), rule.name) for rule in self.rules]
            return coalesce(*names, lit(None).cast("string"))

        return let(words, find_first_failure)


def rejection_order(
    costs: Sequence[float], outcome_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Return rule indices ordered greedily by rejections per unit cost, cheapest first on ties.

    ``outcome_counts`` maps each combination of rejection flags to its document count. Each rule is
    scored only on documents that pass the preceding rules, which deprioritizes overlapping rules.
    """
    order: list[int] = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        n_rejected = {
            rule: sum(n for flags, n in outcome_counts.items() if flags[rule])
            for rule in remaining
        }
        gains = {rule: n_rejected[rule] / max(costs[rule], 1) for rule in remaining}
        order.append(max(gains, key=gains.get))
        remaining.remove(order[-1])
        outcome_counts = {
            flags: n for flags, n in outcome_counts.items() if not flags[order[-1]]
        }
    return order


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES
) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Null text is treated as empty."""
    text = text_or_empty()
    return docs.filter(
        Cascade.fit(docs, rules).broken_rule(text, split_on_whitespace(text)).isNull()
    )


def quality_report(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Return ``doc_id``, text statistics and rule results for each input row.

    ``base_failed`` is true if the text fails any of the ``BASE_RULES``. For the remaining texts,
    ``broken_rule`` is the first failure in the cascade of ``rules``. ``kept`` is true if both checks
    pass. Null text is treated as empty and therefore fails. Duplicate rows and null ids are
    reported normally.
    """
    text, words = col("text"), col("words")
    cascade = Cascade.fit(docs, rules)
    statistics = {
        "n_words": size(words).cast("long"),
        "word_chars": count_word_characters(words),
        "n_symbols": count_symbols(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | _too_repetitive(
        col("n_repeat_words"), n_words
    )
    evaluated_docs = (
        docs.select("doc_id", text_or_empty())
        .withColumn("words", split_on_whitespace(text))
        .withColumns(statistics)
        .withColumn("base_failed", base_failed)
        .withColumn(
            "broken_rule", when(~col("base_failed"), cascade.broken_rule(text, words))
        )
    )
    passes_rules = ~col("base_failed") & col("broken_rule").isNull()
    return evaluated_docs.select(
        "doc_id", *statistics, "base_failed", passes_rules.alias("kept"), "broken_rule"
    )
