"""Test shard plans against the optimal partitioning computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clicktill.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def min_shard_capacity(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = [
            min(max(min_capacities[i], total - prefix_sums[i]) for i in range(n + 1))
            for n, total in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def get_validated_shard_loads(spark, texts, num_shards):
    encoded_texts = [(text or "").encode() for text in texts]
    plan = plan_shards(
        create_documents_df(spark, enumerate(texts)), num_shards, page_bytes=256
    ).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in plan) == [
        (n, len(text) + 16, zlib.crc32(text)) for n, text in enumerate(encoded_texts)
    ]
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    for row in sorted(plan):
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[encoded_texts[row.doc_id]].add(row.shard)
        group_sizes[encoded_texts[row.doc_id]] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    ordered_doc_ids = [
        row.doc_id for row in sorted(plan, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_doc_ids == sorted(
        range(len(encoded_texts)), key=lambda n: encoded_texts.index(encoded_texts[n])
    )
    assert max(loads.values()) == min_shard_capacity(
        list(group_sizes.values()), num_shards
    )
    return loads


@pytest.mark.parametrize("shards", [1, 11])
def test_minimizes_max_shard_size(spark, scattered, shards):
    rng = random.Random(shards)
    texts = [*EDGE_CASE_TEXTS, *("é" * int(rng.expovariate(0.01)) for _ in range(300))]
    assert sorted(get_validated_shard_loads(spark, texts, shards)) == list(
        range(shards)
    )


def test_large_duplicate_group_and_long_text_do_not_skew_other_shards(spark):
    texts = [f"text {n:04}" for n in range(240)]
    texts[120:120] = ["x" * 2_000_000]
    loads = get_validated_shard_loads(spark, texts + ["a copy"] * 200, 10)
    assert sorted(loads.values())[:8] == [30 * 25] * 8


def test_fewer_groups_than_shards(spark):
    assert sorted(get_validated_shard_loads(spark, ["a", "bbbb", "a", "cc"], 40)) == [
        0,
        1,
        2,
    ]


def test_write_shards_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    docs = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)])
    docs = with_conflicting_columns(docs, "slot", "size", "planned_key").withColumn(
        "turn", -F.col("doc_id")
    )
    write_shards(plan_shards(docs, 2, order_col="turn"), docs, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(
        written_df, "shard", "slot", "doc_id", "text", "planned_key"
    ) == [
        (0, 0, None, "b", "clutter"),
        (0, 1, 2, None, "clutter"),
        (1, 0, 1, "a", "clutter"),
        (1, 1, 1, "a", "clutter"),
    ]


def test_empty_input(spark):
    assert plan_shards(create_documents_df(spark, []), 4).collect() == []
