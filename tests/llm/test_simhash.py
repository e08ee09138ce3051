import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import xxhash

from saleslake.llm.simhash import (
    near_duplicate_groups,
    build_spanning_edges,
    remove_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    assert_extra_columns_intact,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if majority[bit]))


def find_near_duplicate_pairs(fingerprints: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def corpus() -> Rows:
    rng, texts = random.Random(3), []
    for _ in range(6):
        text = generate_text(rng, 400)
        texts += [text, text.upper()]
        for _ in range(12):
            texts.append(text := apply_random_edits(rng, text, 1))
    return [*enumerate([*texts, generate_text(rng, 30_000)]), *EDGE_CASE_ROWS]


def brute_force_simhash_clusters(rows: Rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = [bits for _, bits in fingerprints]
    components = reference_connected_components(nodes, find_near_duplicate_pairs(nodes))

    def get_min_doc_id(bits: int) -> int | None:
        doc_ids = {
            doc_id for doc_id, other in fingerprints if other in components[bits]
        }
        return min(doc_ids - {None}, default=None)

    return [(doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in fingerprints]


def test_clusters_match_brute_force(spark):
    expected = brute_force_simhash_clusters(corpus())
    assert (
        10
        < len({cluster_id for _, _, cluster_id in expected})
        < len({bits for _, bits, _ in expected})
    )
    assert_same_rows(near_duplicate_groups(documents(spark, corpus())), expected)


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (7, "a b c d"),
        (3, "A  B c d"),
        (3, "A  B c d"),
        (None, "a b c d"),
        (None, "no id"),
    ]
    deduped_df = remove_near_duplicates(
        documents(spark, [*rows, (8, None), (9, " "), (3, "x y z")])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "A  B c d"), (3, "x y z"), (None, "no id"), (8, None)],
    )
    assert_extra_columns_intact(deduped_df)


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    rng = np.random.default_rng(5)
    bit_flips = [
        rng.choice(64, rng.integers(2, 6), replace=False).tolist() for _ in range(500)
    ]
    fingerprints = [
        to_signed_int64((2**64 - 1) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = build_spanning_edges(
        fingerprints_df, max_distance=3, tile_size=16
    ).collect()
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 1 < len(set(expected.values())) < len(expected)
    assert reference_connected_components(fingerprints, edges) == expected


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
