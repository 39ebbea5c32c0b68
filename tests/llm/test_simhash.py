"""Test SimHash clustering and BK-tree search against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clicktill.llm import bk_trees
from clicktill.llm.simhash import (
    block_masks,
    find_near_duplicates,
    find_spanning_edges,
    split_oversized_buckets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted, create_df, collect_tuples

UINT64_MASK = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = spaced_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def within(left, right, radius=3):
    return ((left ^ right) & UINT64_MASK).bit_count() <= radius


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_random_walk_fingerprints(rng, count):
    values = [rng.getrandbits(64) for _ in range(10)]
    while len(values) < count:
        bit_flips = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bit_flips))
    return sorted({to_signed_int64(value) for value in values})


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "two words", "a a a a a b", generate_text(rng, 20_000)]
    for _ in range(12):
        base = generate_text(rng, 300)
        texts += [
            base,
            base.upper(),
            *(f"{base} {generate_text(rng, n)}" for n in (1, 2, 4, 8, 16)),
        ]
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if within(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    labels = reference_connected_components(range(len(texts)), edges)
    result_df = find_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id", "kept"
    ) == [(n, fingerprints[n], labels[n], labels[n] == n) for n in range(len(texts))]


def test_splitting_and_shuffling_oversized_buckets_preserves_components(
    spark, scattered
):
    values = generate_random_walk_fingerprints(random.Random(3), 600)
    pairs = [pair for pair in combinations(values, 2) if within(*pair)]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = collect_tuples(
        find_spanning_edges(fingerprints_df, radius=3, tree_nodes=8, broadcast_bytes=0)
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, pairs)


def generate_near_duplicate_fingerprints(rng, count):
    """Simulate fingerprints of variants of one text by flipping a few bits from a fixed subset."""
    base = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(16, 63), 23)]
    bit_flips = (rng.sample(variable_bits, rng.randint(2, 10)) for _ in range(count))
    return sorted(
        {to_signed_int64(base ^ sum(1 << bit for bit in bits)) for bits in bit_flips}
    )


@pytest.mark.parametrize(("radius", "most"), [(1, 4), (2, 30), (3, 256)])
def test_splitting_single_bucket_keeps_near_duplicate_pairs_colocated(
    spark, radius, most
):
    values = generate_near_duplicate_fingerprints(random.Random(17), 1500)
    nodes_df = create_df(
        spark, "fingerprint bigint, bucket bigint", [(value, 0) for value in values]
    )
    split_df, num_replicas = split_oversized_buckets(nodes_df, radius, most)
    rows = collect_sorted(split_df, "fingerprint", "bucket")
    buckets_by_fingerprint = defaultdict(set)
    for value, bucket in rows:
        buckets_by_fingerprint[value].add(bucket)
    assert max(Counter(bucket for _, bucket in rows).values()) <= most
    assert len(rows) <= len(values) + num_replicas
    pairs = [pair for pair in combinations(values, 2) if within(*pair, radius)]
    assert pairs and all(
        buckets_by_fingerprint[left] & buckets_by_fingerprint[right]
        for left, right in pairs
    )


def test_large_near_duplicate_group_matches_brute_force(spark, scattered):
    values = generate_near_duplicate_fingerprints(random.Random(18), 1500)
    pairs = [pair for pair in combinations(values, 2) if within(*pair)]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = collect_tuples(
        find_spanning_edges(
            fingerprints_df, radius=3, tree_nodes=128, broadcast_bytes=0
        )
    )
    expected = reference_connected_components(values, pairs)
    assert len(set(expected.values())) > 100
    assert reference_connected_components(values, edges) == expected


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_bk_forest_search_returns_exactly_the_nodes_within_radius(radius):
    values = [*generate_random_walk_fingerprints(random.Random(4), 300), 0, -1]
    buckets = np.arange(len(values)) % 3
    forest = bk_trees.build_forest(buckets, np.array(values))
    matches = [
        (int(probe), int(forest.fingerprints[node]))
        for batch in bk_trees.search(forest, buckets, np.array(values), radius)
        for probe, node in zip(*batch)
    ]
    assert sorted(matches) == sorted(
        (probe, candidate)
        for probe, value in enumerate(values)
        for candidate in values[probe % 3 :: 3]
        if within(value, candidate, radius)
    )


@pytest.mark.parametrize(("corpus", "tables"), [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(corpus, tables):
    masks = block_masks(3, corpus)
    assert len(masks) == tables
    for bit_flips in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bit_flips) == 0 for mask in masks)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_documents_df(
        spark, [(2, "a b"), (2, "a b"), (None, "A B"), (None, "c")]
    )
    result_df = find_near_duplicates(
        with_conflicting_columns(docs, "fingerprint", "root", "kept")
    )
    assert collect_sorted(result_df, "doc_id", "component_id", "kept") == [
        (2, 2, True),
        (2, 2, True),
        (None, 2, False),
        (None, None, True),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
