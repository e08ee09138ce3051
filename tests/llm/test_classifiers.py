import math
import random
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from saleslake.llm.label_model import LabelModel
from saleslake.llm.linear import N_FEATURES, FtrlConfig, labelled_texts
from saleslake.llm.near_copies import with_copy_weights
from saleslake.llm.quality_classifier import ngram_features, train_quality_classifier
from saleslake.llm.toxicity import train_toxicity_classifier, remove_toxic_documents
from saleslake.llm.voters import (
    ENGLISH_VOTERS,
    Lexicon,
    Pattern,
    TokenizedTexts,
    cast_votes,
    mine_lexicons,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    documents,
    apply_random_edits,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def score_documents(spark, classifier, rows) -> list[float]:
    return [
        row[0]
        for row in documents(spark, rows).select(classifier.score("text")).collect()
    ]


def generate_toxic_text(rng: random.Random, toxic_terms: list[str]) -> str:
    """Generate synthetic text that ends with three toxic terms."""
    return f"{generate_text(rng, rng.randint(20, 200))} {' '.join(rng.choices(toxic_terms, k=3))}"


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(7)
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.2, l2=0.3)
    rows = ngram_features(
        pa.array([generate_text(rng, rng.randrange(9), 12) for _ in range(60)]), 2
    )
    targets = np.array([rng.random() for _ in range(60)])
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        thresholded_z = (
            0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for start, end, target in zip(
        rows.offsets, rows.offsets[1:], targets, strict=False
    ):
        x = dict(zip(rows.features[start:end], rows.values[start:end], strict=True))
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - target
        for i, gradient in ((i, error * value) for i, value in x.items()):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
    state = np.zeros((2, N_FEATURES))
    ftrl.update(state, rows, targets)
    learned_weights = ftrl.weights(state[0], np.sqrt(state[1]))
    assert learned_weights[list(z)] == pytest.approx([compute_weight(i) for i in z])
    assert 0 < np.count_nonzero(learned_weights) < len(z)


def test_training_code_unpickles_without_importing_package():
    unpickle_script = "import pickle, sys; sys.modules['saleslake'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        (FtrlConfig(), ngram_features, cast_votes, ENGLISH_VOTERS, LabelModel)
    )
    subprocess.run([sys.executable, "-c", unpickle_script], input=payload, check=True)


def test_ngrams_do_not_cross_document_boundaries():
    weights = np.random.default_rng(1).normal(size=N_FEATURES)
    texts = ["a b, b c", None, "c", "", "c c!!"]
    unbatched_scores = [
        ngram_features(pa.array([text], pa.string()), 3).dot(weights)[0]
        for text in texts
    ]
    assert ngram_features(pa.array(texts), 3).dot(weights) == pytest.approx(
        unbatched_scores
    )


def test_labelled_texts_handles_nulls_conflicts_and_example_limit(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c"), (5, "d")]
    )
    labels_df = labels(
        spark, [(1, 1), (2, 0), (3, 1), (4, None), (None, 1), (5, 0), (5, 1), (6, 1)]
    )
    assert_same_rows(
        labelled_texts(docs_df, labels_df, 10), [("a", 0.5), ("", 1.0), ("d", 0.5)]
    )
    assert labelled_texts(docs_df, labels_df, 1).count() <= 1


def test_quality_classifier_trains_across_shards_and_generalizes(spark):
    rng = random.Random(8)

    def generate_example(n: int) -> str:
        clean_text = generate_text(rng, rng.randint(20, 100), 300)
        repetitive_text = " ".join(
            f"{word} " * 4 for word in generate_text(rng, 9, 10**6).split()
        )
        return (
            clean_text
            if n % 3
            else rng.choice([clean_text.replace(" ", " | "), repetitive_text])
        )

    docs_df = documents(
        spark, [*((n, generate_example(n)) for n in range(600)), *EDGE_CASE_ROWS]
    )
    labels_df = labels(spark, ((n, int(n % 3 > 0)) for n in range(600)))
    classifier = train_quality_classifier(
        docs_df, labels_df, training=FtrlConfig(examples_per_shard=200)
    )
    holdout_scores = score_documents(
        spark, classifier, [(n, generate_example(n)) for n in range(90)]
    )
    assert [score >= 0.5 for score in holdout_scores] == [n % 3 > 0 for n in range(90)]
    assert all(
        0 <= score <= 1 for score in score_documents(spark, classifier, EDGE_CASE_ROWS)
    )
    assert (
        score_documents(spark, classifier, [(1, generate_text(rng, 200_000, 300))])[0]
        > 0.5
    )


def test_label_model_estimates_accuracies_and_downweights_correlated_voter():
    rng = np.random.default_rng(3)
    true_labels = rng.random(40_000) < 0.2
    firing_rates = np.array(
        [[0.1, 0.02, 0.05, 0.01, 0.03, 0.02], [0.6, 0.8, 0.7, 0.5, 0.6, 0.7]]
    )
    vote_matrix = (
        rng.random((len(true_labels), 6)) < firing_rates[true_labels.astype(int)]
    ).astype(int)
    votes, counts = np.unique(
        np.hstack([vote_matrix, vote_matrix[:, :1]]), axis=0, return_counts=True
    )
    model = LabelModel.fit(votes, counts, np.full(len(votes), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.firing_rates()[:, :6] == pytest.approx(firing_rates, abs=0.04)
    assert model.correlations()[0, 6] > 0.3 > 0.01 > model.correlations()[0, 1]
    assert model.posterior(np.array([[1, 0, 0, 0, 0, 0, 1]]))[0] < 0.1


def test_votes_distinguish_sparse_from_dense_matches():
    voters = [Lexicon("words", ["blip", "zor*"]), Pattern("phrase", r"go \w+ away")]
    texts = [
        "“BLIP,” Zorking!",
        "blips azor",
        "go far away",
        None,
        f"blip blip {'x ' * 900}",
    ]
    votes = cast_votes(TokenizedTexts(pa.array(texts)), voters)
    assert votes.tolist() == [[2, 0], [0, 0], [0, 1], [0, 0], [1, 0]]


def test_toxicity_classifier_trains_without_labels(spark):
    rng = random.Random(5)
    toxic_terms = [
        entry.rstrip("*") for voter in ENGLISH_VOTERS[:4] for entry in voter.entries
    ]
    rows = [
        (n, generate_text(rng, 80) if n % 8 else generate_toxic_text(rng, toxic_terms))
        for n in range(800)
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    filtered_df = remove_toxic_documents(
        docs_df, train_toxicity_classifier(docs_df, labels(spark, []))
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] % 8] + EDGE_CASE_ROWS,
    )
    assert_extra_columns_intact(filtered_df)


def test_toxicity_classifier_learns_out_of_lexicon_terms_from_labels(spark):
    rng = random.Random(6)
    toxic_terms = [f"zork{a}{b}" for a in "aeiou" for b in "lmnrst"]
    rows = [
        (n, generate_text(rng, 80) if n % 8 else generate_toxic_text(rng, toxic_terms))
        for n in range(800)
    ]
    labels_df = labels(spark, ((n, int(n % 8 == 0)) for n in range(300)))
    classifier = train_toxicity_classifier(documents(spark, rows), labels_df)
    holdout_rows = [
        (1, generate_toxic_text(rng, ["zorkyx", "zorkyz"])),
        (2, generate_text(rng, 100_000)),
        (3, None),
    ]
    assert [
        score >= 0.5 for score in score_documents(spark, classifier, holdout_rows)
    ] == [True, False, False]


def test_mine_lexicons_returns_all_terms_with_sufficient_gain(spark):
    # Each synthetic term appears in three toxic texts that have no other words in common.
    toxic_terms = [f"zork{n:04}" for n in range(3200)]
    rows = [
        (f"{a}{word} {word} {b}{word} {word}", 1.0)
        for word in toxic_terms
        for a, b in ("ab", "cd")
    ]
    rows += [(f"{word} {word}", 1.0) for word in toxic_terms]
    word_lexicon, *_ = mine_lexicons(
        spark.createDataFrame(rows, "text string, label double")
    )
    assert sorted(word_lexicon.entries) == toxic_terms


@pytest.mark.parametrize("n_edits", [3, 100])
def test_long_toxic_near_duplicates_do_not_mask_toxic_terms_or_flag_benign_terms(
    spark, n_edits
):
    # Synthetic data: a third of the labelled rows are near-duplicates with their own toxic terms.
    rng = random.Random(9)
    toxic_terms = [f"zork{a}{b}" for a in "aeiou" for b in "lmnrst"]
    benign_terms = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(600)]
    long_text = " ".join(rng.sample(benign_terms * 3 + ["idiot", "scum"] * 20, 1840))
    texts = [
        generate_text(rng, 80) if n % 16 else generate_toxic_text(rng, toxic_terms)
        for n in range(400)
    ]
    texts += [apply_random_edits(rng, long_text, n_edits) for _ in range(200)]
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, ((n, int(n % 16 == 0 or n >= 400)) for n in range(600)))

    lexicons = mine_lexicons(labelled_texts(docs_df, labels_df, 600))
    assert {entry[:4] for lexicon in lexicons for entry in lexicon.entries} == {"zork"}
    toxic_texts = [
        apply_random_edits(rng, long_text, n_edits),
        *(generate_toxic_text(rng, toxic_terms) for _ in range(19)),
    ]
    clean_texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(benign_terms, 20))}"
        for _ in range(20)
    ]
    holdout_scores = score_documents(
        spark,
        train_toxicity_classifier(docs_df, labels_df),
        enumerate(toxic_texts + clean_texts),
    )
    assert [score >= 0.5 for score in holdout_scores] == [True] * 20 + [False] * 20


def test_near_duplicates_with_same_label_split_weight_evenly(spark):
    rng = random.Random(10)
    text = generate_text(rng, 200)
    repetitive_text = " ".join([generate_text(rng, 10)] * 100)
    expected = [(apply_random_edits(rng, text, 5), 1.0, 1 / 8) for _ in range(8)]
    expected += [(apply_random_edits(rng, text, 5), 0.0, 1 / 2) for _ in range(2)]
    expected += [
        (apply_random_edits(rng, repetitive_text, 20), 1.0, 1 / 4) for _ in range(4)
    ]
    expected += [
        (generate_text(rng, n), 1.0, 1.0) for n in (1, 1, 2, 200, 20_000, 20_000)
    ]
    expected += [("", 0.0, 1 / 2), (None, 0.0, 1 / 2)]
    examples_df = spark.createDataFrame(
        [row[:2] for row in expected], "text string, label double"
    )
    assert_same_rows(with_copy_weights(examples_df), expected)


@pytest.mark.parametrize("train", [train_quality_classifier, train_toxicity_classifier])
def test_empty_training_set_gives_neutral_scores(spark, train):
    classifier = train(documents(spark, []), labels(spark, []))
    assert score_documents(spark, classifier, [(1, "anything"), (2, None)]) == [
        0.5,
        0.5,
    ]
