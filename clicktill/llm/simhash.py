"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Probing every tree with every fingerprint would be quadratic. Instead, fingerprints are bucketed by
bit blocks so that any two within the Hamming radius share a bucket (Manku et al., 2007), and each
shard's trees are joined only to that shard's fingerprints. Buckets skewed by a large group of
near-duplicates are split recursively in the same way, using the bits that still vary within them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.llm import bk_trees
from clicktill.llm.arrays import expand_ranges, make_struct_array
from clicktill.llm.documents import DOC_KEY, doc_key
from clicktill.llm.words import (
    WHITESPACE_LOWER_RULE,
    Words,
    iter_word_chunks,
    make_text_udf,
)
from clicktill.operators.components import connected_components
from clicktill.operators.frames import union_by_name
from clicktill.sources.scratch import materialize_scratch_table

_SEED = 42
_BUCKET_NODES = 256
_NODE_BYTES = 8 * len(bk_trees.Forest._fields)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the text's SimHash: a bigint of the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A
    text shorter than a shingle forms a single shingle. A null text or one with no words returns 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_nodes: int = 8192,
    broadcast_bytes: int = 10 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance``.

    Each task searches about ``tree_nodes`` nodes at a time. Trees are broadcast if their total size
    is known to fit in ``broadcast_bytes``; otherwise a shuffle join is used. Neither setting affects
    the result: no match is ever missed.

    Returns each input row's id, ``fingerprint``, ``component_id`` (the component's smallest id),
    ``kept`` (whether it is that document) and ``doc_key``. Null and empty texts have fingerprint 0
    and match like any other; long texts are not truncated. A null id is kept only if its component
    has no other id. Duplicate rows get identical results, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 31"
        )
    fingerprints = materialize_scratch_table(
        docs.select(
            doc_key(id_col, text_col).alias(DOC_KEY),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    edges = find_spanning_edges(
        fingerprints.select("fingerprint"), max_distance, tree_nodes, broadcast_bytes
    )
    roots = connected_components(edges, "one", "other").toDF("fingerprint", "root")
    members = fingerprints.join(roots, "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_docs = materialize_scratch_table(
        members.groupBy("root").agg(F.min(DOC_KEY).alias("leader"))
    )
    return members.join(canonical_docs, "root").select(
        F.col(DOC_KEY)["id"].alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        (F.col(DOC_KEY) == F.col("leader")).alias("kept"),
        DOC_KEY,
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within ``radius``."""
    count = fingerprints.count()
    masks = block_masks(radius, count)
    buckets = (
        F.xxhash64(F.lit(table_id), F.col("fingerprint").bitwiseAND(mask))
        for table_id, mask in enumerate(masks)
    )
    nodes = fingerprints.distinct().withColumn("bucket", F.explode(F.array(*buckets)))
    nodes, num_copies = split_oversized_buckets(nodes, radius, tree_nodes // 2)
    node_count = count * len(masks) + num_copies
    # Size shards to be half full, so that only those with large buckets need to be sliced.
    nodes = nodes.withColumn(
        "shard", F.pmod("bucket", F.lit(2 * node_count // tree_nodes + 1))
    )
    slice_counts = nodes.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_nodes).alias("slices")
    )
    forest_schema = ", ".join(
        f"{name} array<bigint>" for name in bk_trees.Forest._fields
    )
    trees = materialize_scratch_table(
        nodes.join(
            materialize_scratch_table(slice_counts.where("slices > 1")), "shard", "left"
        )
        .withColumn(
            "slice", F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
        )
        .groupBy("shard", "slice")
        .applyInArrow(
            _build_trees, f"shard bigint, slice bigint, forest struct<{forest_schema}>"
        )
    )
    probes = trees.toDF("shard", "probe_slice", "probes")
    if node_count * _NODE_BYTES <= broadcast_bytes:
        trees = F.broadcast(trees)
    return (
        probes.withColumn("slice", F.explode(F.sequence(F.lit(0), "probe_slice")))
        .join(trees, ["shard", "slice"])
        .select("forest", "probes")
        .mapInArrow(partial(_search_trees, radius=radius), "one bigint, other bigint")
    )


def block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Out of radius + k blocks, at least k are identical. A larger corpus uses a larger k, which
    produces more masks but keeps the buckets small.
    """
    bits_needed = math.log2(max(num_fingerprints / _BUCKET_NODES, 1))
    blocks_per_mask = next(
        (k for k in (1, 2, 3) if 64 * k / (radius + k) >= bits_needed), 4
    )
    blocks = np.array_split(np.int64(1) << np.arange(64), radius + blocks_per_mask)
    return [
        int(np.concatenate(subset).sum())
        for subset in combinations(blocks, blocks_per_mask)
    ]


def split_oversized_buckets(
    nodes: DataFrame, radius: int, max_size: int
) -> tuple[DataFrame, int]:
    """Split each ``bucket`` larger than ``max_size`` so that every near pair still shares a bucket.

    The bucket's varying bits are assigned round-robin to radius + 1 blocks, and any pair within the
    radius matches on at least one. Sub-buckets vary in fewer bits, so the loop terminates. A bucket
    is not split if it is too small to justify replicating it once per block. Returns the rebucketed
    nodes and the number of node copies created.
    """
    num_blocks = radius + 1
    is_oversized = F.col("members") > float(max(max_size, num_blocks**num_blocks))
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    sub_bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    finalized_dfs, num_copies = [], 0
    while True:
        buckets = nodes.groupBy("bucket").agg(
            F.count("*").alias("members"), varying_bits
        )
        masks = _split_mask_round_robin(F.col("varying"), num_blocks).alias("masks")
        oversized = materialize_scratch_table(
            buckets.where(is_oversized).select("bucket", masks)
        )
        if oversized.isEmpty():
            return union_by_name(nodes, *finalized_dfs), num_copies
        finalized_dfs.append(nodes.join(oversized, "bucket", "left_anti"))
        replicated = nodes.join(oversized, "bucket").withColumn(
            "mask", F.explode("masks")
        )
        nodes = materialize_scratch_table(
            replicated.select("fingerprint", sub_bucket.alias("bucket"))
        )
        num_copies += nodes.count()


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_blocks`` masks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_blocks))), build_block_mask)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    chunks = iter_word_chunks(texts, WHITESPACE_LOWER_RULE, shingle_words)
    margins = sum(_bit_margins(words, shingle_words) for _, words in chunks)
    return pa.array(np.packbits(margins > 0).view("<i8"))


def _bit_margins(words: Words, shingle_words: int) -> np.ndarray:
    """Return the count of ones minus zeros across shingle hashes, indexed by text, byte and bit."""
    data, offsets = words.packed()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, starts = expand_ranges(words.firsts[:-1], counts)
    bounds = map(
        slice,
        memoryview(offsets[starts]),
        memoryview(offsets[starts + widths[rows]] - 1),
    )
    digests = map(xxhash.xxh64_intdigest, map(data.__getitem__, bounds), repeat(_SEED))
    hash_bytes = np.fromiter(digests, "<u8", len(rows)).view(np.uint8).reshape(-1, 8)

    # A per-text histogram of each byte's 256 values is much cheaper than counting 64 separate bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bit_counts = np.empty((len(counts), 8, 8), np.int64)
    bin_offsets = rows * 256
    for byte in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte], minlength=256 * len(counts)
        )
        bit_counts[:, byte] = histogram.reshape(-1, 256) @ byte_to_bits
    return 2 * bit_counts - counts[:, None, None]


def _build_trees(nodes: pa.Table) -> pa.Table:
    forest = bk_trees.build_forest(
        nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy()
    )
    fields = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in forest._asdict().items()
    }
    return nodes.select(["shard", "slice"])[:1].append_column(
        "forest", make_struct_array(**fields)
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each forest and emit one edge per matched fingerprint instead of all matching pairs."""
    for batch in batches:
        for pair in zip(batch["forest"], batch["probes"]):
            forest, probes = (
                bk_trees.Forest(*(array.values.to_numpy() for array in side.values()))
                for side in pair
            )
            fingerprints = np.concatenate([forest.fingerprints, probes.fingerprints])
            distinct, vertex_ids = np.unique(fingerprints, return_inverse=True)
            node_vertices, probe_vertices = np.split(
                vertex_ids, [len(forest.fingerprints)]
            )
            roots = np.arange(len(distinct))
            matches = bk_trees.search(
                forest, probes.buckets, probes.fingerprints, radius
            )
            for probe_indices, node_indices in matches:
                _union_pairs(
                    roots, probe_vertices[probe_indices], node_vertices[node_indices]
                )
            non_root = distinct != distinct[roots]
            yield pa.record_batch(
                {"one": distinct[non_root], "other": distinct[roots[non_root]]}
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, in a fully path-compressed union-find array."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
