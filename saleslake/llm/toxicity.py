"""Weakly supervised toxicity classification: voters, a label model, then a linear classifier."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from saleslake.llm.batches import binary_array, make_text_udf
from saleslake.llm.columns import text_or_empty
from saleslake.llm.label_model import LabelModel
from saleslake.llm.linear import (
    FtrlConfig,
    LinearClassifier,
    SparseRows,
    fit_classifier,
    labelled_texts,
)
from saleslake.llm.near_copies import with_copy_weights
from saleslake.llm.voters import (
    ENGLISH_VOTERS,
    TokenizedTexts,
    Voter,
    cast_votes,
    mine_lexicons,
)
from saleslake.llm.words import hash_values
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files

THRESHOLD = 0.5


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_examples: int = 30_000,
    training: FtrlConfig = FtrlConfig(),
) -> LinearClassifier:
    """Train a toxicity classifier from voters (labelling functions) and any available labels.

    1. Mine additional lexicons from the documents of at most ``max_examples`` labelled ids.
    2. Apply all voters to all documents and fit a label model to the vote counts, using the
       labelled documents as supervision. As in step 1, near-duplicates among them count once.
    3. Use the label model to assign soft labels to about ``max_examples`` documents, labelled or
       not, and train a linear classifier on them with word and vote features.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic), and may be empty. Null ids and labels are
    ignored, and conflicting labels are averaged. Null text is treated as empty, duplicate texts
    form one example, and other columns are ignored. If ``docs`` is empty, every score is 0.5.
    """
    spark = docs.sparkSession
    with Intermediates(spark):
        labelled = with_copy_weights(
            materialize(labelled_texts(docs, labels, max_examples))
        )
        voters = (*voters, *mine_lexicons(labelled))
        cleanup_shuffle_files(spark)

        texts = docs.select(text_or_empty())
        label_model = fit_label_model(
            texts.unionByName(labelled, allowMissingColumns=True), voters
        )

        def predict_posterior(some: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(cast_votes(TokenizedTexts(some), voters))
            )

        is_sampled = pmod(xxhash64("text"), lit(max(docs.count(), 1))) < max_examples
        label = make_text_udf(predict_posterior, "double")("text")
        examples = materialize(
            texts.filter(is_sampled).distinct().withColumn("label", label)
        )
        return fit_classifier(
            examples, partial(_extract_features, voters=voters), training
        )


def remove_toxic_documents(docs: DataFrame, classifier: LinearClassifier) -> DataFrame:
    """Return the rows that score below ``THRESHOLD``, preserving all columns."""
    return docs.filter(classifier.score("text") < THRESHOLD)


def fit_label_model(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    """Fit a label model to rows with ``text`` and ``label`` (null if unknown).

    Spark aggregates by vote combination, so the collected size is bounded by the number of voters
    regardless of the row count. Rows are weighted by ``copy_weight`` when present.
    """

    def encode_votes(texts: pa.Array) -> pa.Array:
        votes = cast_votes(TokenizedTexts(texts), voters)
        return binary_array(np.arange(len(texts) + 1) * len(voters), votes.ravel())

    votes_col = make_text_udf(encode_votes, "binary")("text").alias("votes")
    weight = coalesce("copy_weight", lit(1)) if "copy_weight" in df.columns else lit(1)
    weighted_votes = df.select(
        votes_col, F.round("label").alias("label"), weight.alias("weight")
    )
    counts = weighted_votes.groupBy("votes", "label").agg(
        F.round(F.sum("weight"), 6).alias("count")
    )
    counts = counts.toArrow().sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = np.frombuffer(b"".join(counts["votes"].to_pylist()), np.int8).reshape(
        -1, len(voters)
    )
    return LabelModel.fit(votes, counts["count"].to_numpy(), counts["label"].to_numpy())


def _extract_features(some: pa.Array, voters: Sequence[Voter]) -> SparseRows:
    texts = TokenizedTexts(some)
    votes = cast_votes(texts, voters)
    vote_features = np.hstack([votes >= 1, votes >= 2])
    hashes = hash_values(texts.distinct.view(pa.binary()))
    return SparseRows.of(texts.owner, hashes[texts.codes], vote_features)
