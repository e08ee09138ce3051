"""Test the corpus jobs on the sample tables using their production settings."""

import hashlib
import math
import zlib

import pytest
from pyspark.sql.functions import avg, collect_list

from saleslake.llm import queries
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
)
from tests.llm import test_simhash
from tests.llm.test_packing import count_contiguous_sequences


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple[int, str]]:
    return query_duckdb(sample, "SELECT doc_id, text FROM documents")


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("job", [queries.exact_top_k_search, queries.substring_dedup])
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, get_reference_sql(job))


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample, texts
):
    held_out = queries.language_model_scores(spark, sample).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n, _ in texts if assign_fold(n, 7) == 2
    }
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > math.log10(2)


def test_packing_overhead_is_under_half_a_percent(spark, sample, texts):
    pieces = queries.best_fit_packing(spark, sample).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == sorted(dict(texts))
    assert (
        count_contiguous_sequences(pieces, 1024)
        < 1.005 * sum(row.length for row in pieces) / 1024
    )


def test_fingerprints_are_reported_in_hexadecimal(spark, sample, texts):
    clusters = test_simhash.brute_force_simhash_clusters(texts)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", cluster_id)
        for doc_id, bits, cluster_id in clusters
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, sample), expected)


def test_byte_bpe_round_trip_is_lossless(spark, sample, texts):
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    result_df = queries.byte_bpe_round_trip(spark, sample)
    assert_same_rows(result_df.select("doc_id", "decoded_sha256"), digests)


@pytest.mark.parametrize(
    ("job", "mark"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, sample, job, mark):
    sf_dir = sample.replace("sf0.01", "sf0.1")
    scored_df = job(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    by_label = scored_df.filter("held_out").groupBy(mark)
    positive_rates = by_label.agg(avg("predicted"), collect_list("doc_id")).collect()
    assert len(positive_rates) == 2
    for label, rate, doc_ids in positive_rates:
        assert rate > 0.85 if label else rate < 0.06
        assert {assign_fold(doc_id, 5) for doc_id in doc_ids} == {0}
