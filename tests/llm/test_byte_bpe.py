import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import array, lit

from saleslake.llm.byte_bpe import MAX_FOLDED_BYTES, BytePairEncoding
from saleslake.llm.chunks import SPLIT_PATTERN
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_fuzz_texts,
)


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return BytePairEncoding.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def assert_matches_library(
    spark, encoding: BytePairEncoding, rows: list, **options
) -> None:
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoding.ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        token_ids = reference_encoding.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                token_ids,
                np.array(token_ids, "<u4").tobytes(),
                (text or "").encode(),
            )
        )
    encoded_df = encoding.encode(documents(spark, rows), **options)
    assert_same_rows(
        encoded_df.select(
            "*", encoding.serialize("token_ids"), encoding.decode("token_ids")
        ),
        expected,
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, encoding):
    rng = random.Random(6)
    lengths = (MAX_FOLDED_BYTES, MAX_FOLDED_BYTES + 1, 20_000)
    texts = ["".join(rng.choices("aeinrst", k=length)) for length in lengths]
    texts += [
        *generate_fuzz_texts(rng, 500),
        generate_text(rng, 100_000),
        "=" * 700,
        " " * 600 + "a",
    ]
    assert_matches_library(
        spark, encoding, [*enumerate(texts), *EDGE_CASE_ROWS], max_common_words=6000
    )


def test_ties_merge_leftmost_first_and_in_vocabulary_words_skip_merges(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"bc",
        b"ab",
        b"aab",
        b"xyz",
    ]
    small_encoding = BytePairEncoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    rows = list(enumerate(["aaa", "aaaaab", "abc", "xyz", "xyzz"]))
    assert_matches_library(spark, small_encoding, rows, max_common_words=0)


def test_decode_skips_unknown_token_ids(spark, encoding):
    token_ids = array(lit(encoding.ranks[b"a"]), lit(-1), lit(10**6), lit(None))
    assert spark.range(1).select(encoding.decode(token_ids)).first()[0] == b"a"


def test_encode_handles_empty_input_and_avoids_shuffle(spark, encoding):
    encoded_df = encoding.encode(documents(spark, []))
    assert encoded_df.collect() == []
    assert ") Exchange" not in get_query_plan(encoded_df)
