"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages but the last preserve their input columns, and stages that shorten the text also update
``n_chars``. See the underlying operators for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from saleslake.llm.line_dedup import remove_duplicate_lines
from saleslake.llm.packing import pack
from saleslake.llm.queries import SEQUENCE_TOKENS, read_training_labels, sequence_pieces
from saleslake.llm.simhash import remove_near_duplicates
from saleslake.llm.substring_dedup import remove_duplicate_substrings
from saleslake.llm.toxicity import train_toxicity_classifier, remove_toxic_documents
from saleslake.sources.extracts import read_with_inferred_schema
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and drop flagged rows. Null text counts as empty."""
    labels = read_training_labels(spark, sf_dir, "toxic")
    return remove_toxic_documents(docs, train_toxicity_classifier(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. Rows are kept even if their text becomes empty."""
    return _update_char_counts(remove_duplicate_lines(docs, threshold=0.8))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once. No rows are dropped."""
    return _update_char_counts(remove_duplicate_substrings(docs, window=35))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    pieces = sequence_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    never forces a completed stage to be recomputed.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Intermediates(spark) as intermediates:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
            cleanup_shuffle_files(spark)
        return intermediates.keep(last_stage(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
