"""Test source mixing against reference fair queuing and budget allocation logic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktill.llm.mixing import cycled_weights, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted, create_df

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def reference_allocation(sizes, weights, budget, max_epochs):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped_sources = {
            s
            for s in remaining_sources
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        }
        shares = {s: budget_per_weight * weights[s] for s in remaining_sources}
        targets |= {s: max_epochs * sizes[s] for s in capped_sources} or shares
        remaining_sources -= set(targets)
    return targets


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = create_df(spark, DOCS, [(1, "", s) for s in ("é", None, "b", "B", "", "b")])
    weights = cycled_weights(docs, (3, 1, 2))
    assert collect_sorted(weights) == [("", 3), ("B", 1), ("b", 2), ("é", 3), (None, 1)]


def test_mix_matches_weighted_fair_queue_truncated_at_budget(spark, scattered):
    rng = random.Random(8)
    weights = {
        "hot": 1.0,
        "tiny": 3.0,
        "plain": 2.0,
        "other": 1.0,
        None: 0.5,
        "wordless": 2.0,
    }
    sources = ["hot"] * 300 + ["tiny"] * 5 + ["plain", "other", None] * 150
    rows = [
        (n, generate_text(rng, rng.randrange(30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1 - n, text, "plain") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((-99, None, "wordless"))
    source_by_doc_id = {n: source for n, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(spaced_words(text))
    budget = 1.5 * sizes.total()
    targets = reference_allocation(sizes, weights, budget, 2)

    def collect_mix(num_partitions):
        docs = create_df(spark, DOCS, rows)
        weights_df = create_df(spark, WEIGHTS, weights.items())
        mix = mix_sources(
            docs.repartition(num_partitions), weights_df, budget_share=1.5, max_epochs=2
        )
        return sorted(mix.collect())

    mix = collect_mix(3)
    assert [row.doc_id for row in mix] == sorted(source_by_doc_id)
    for row in mix:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * len(row.positions) <= 2 * row.size

    schedule = sorted((position, row) for row in mix for position in row.positions)
    assert [position for position, _ in schedule] == list(range(len(schedule)))
    sampled_sizes, finish_times = defaultdict(int), []
    for _, row in schedule:
        source = source_by_doc_id[row.doc_id]
        sampled_sizes[source] += row.size
        finish_times.append(sampled_sizes[source] / weights[source])
    assert finish_times == sorted(finish_times)
    assert sum(sampled_sizes.values()) == pytest.approx(budget, abs=15)
    assert sampled_sizes == pytest.approx(targets, abs=30)
    assert collect_mix(5) == mix


def test_long_document_does_not_cause_other_source_to_exceed_target(spark):
    rows = [(n, "w", "short") for n in range(1000)] + [(-1, "w " * 1000, "long")]
    weights = create_df(spark, WEIGHTS, [("short", 1.0), ("long", 1.0)])
    mix = mix_sources(create_df(spark, DOCS, rows), weights, budget_share=0.4)
    assert collect_sorted(mix.groupBy("size", "target").sum("taken")) == [
        (1, 400, 400),
        (1000, 400, 0),
    ]


def test_duplicate_rows_null_ids_missing_weights_and_conflicting_columns(spark):
    long_text = "w " * 300_000
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, long_text, "s"),
        (3, "c", "unweighted"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS, rows), "size", "weight", "row", "target"
    )
    weights = create_df(spark, WEIGHTS, [("s", 1.0), ("s", None), ("absent", 5.0)])
    assert collect_sorted(
        mix_sources(docs, weights, budget_share=3), "doc_id", "target", "taken"
    ) == [
        (1, 300_004, 2),
        (1, 300_004, 2),
        (3, 0, 0),
        (None, 300_004, 300_000),
    ]


def test_empty_input(spark):
    docs = create_df(spark, DOCS, [])
    assert (
        mix_sources(docs, cycled_weights(docs, (1,)), size=F.length("text")).collect()
        == []
    )
