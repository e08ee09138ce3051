"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the 0/1 labels ``quality``
and ``toxic`` for some documents; ``embeddings`` has ``vec_id`` and ``embedding``. Large outputs are
reported as digests, so that two runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from saleslake.llm.byte_bpe import BytePairEncoding
from saleslake.llm.columns import in_fold, split_on_whitespace
from saleslake.llm.language_model import score_documents
from saleslake.llm.line_dedup import deduplicate_lines
from saleslake.llm.linear import LinearClassifier
from saleslake.llm.packing import pack, tokenize_into_pieces
from saleslake.llm.quality_classifier import train_quality_classifier
from saleslake.llm.quality_rules import quality_report
from saleslake.llm.simhash import near_duplicate_groups
from saleslake.llm.substring_dedup import deduplicate_substrings
from saleslake.llm.toxicity import THRESHOLD, train_toxicity_classifier
from saleslake.llm.vector_search import quantize, top_k_inner_products
from saleslake.sources.extracts import read_with_inferred_schema

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
QUALITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    return score_documents(_read_documents(spark, data_dir), held_out=in_fold(7, 2))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a position in a 1,024-token training sequence."""
    pieces = sequence_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    digests = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack(digests, SEQUENCE_TOKENS)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five highest inner products for each embedding whose id is divisible by 50."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans that occur more than once; return word counts and a digest of the rest."""
    deduplicated = deduplicate_substrings(_read_documents(spark, data_dir), window=35)
    digest = sha2(array_join(split_on_whitespace("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual vocabulary, and decode it again."""
    encoding = BytePairEncoding.from_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return encoding.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(encoding.serialize("token_ids"), 256).alias("ids_sha256"),
        sha2(encoding.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    classifier = train_quality_classifier(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _classify_documents(docs, classifier, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using labeling functions and 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    classifier = train_toxicity_classifier(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _classify_documents(docs, classifier, THRESHOLD)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes all quality rules."""
    return quality_report(_read_documents(spark, data_dir)).drop("broken_rule")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, at 80% word similarity."""
    return deduplicate_lines(_read_documents(spark, data_dir), threshold=0.8)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` as ``label``, excluding the 20% of documents in the holdout set."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_label_held_out()
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit a training sequence."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _is_label_held_out() -> Column:
    return in_fold(5, 0)


def _classify_documents(
    docs: DataFrame, classifier: LinearClassifier, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
