"""Test that skew-aware operators match their standard equivalents and distribute hot keys."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from clicktill.operators.sequences import as_of_join, with_previous, with_row_number
from clicktill.operators.skew import many_to_many_join, lookup_join
from tests.support import RECEIVED_AT, collect_sorted, create_df


def generate_skewed_rows(seed, count):
    """Generate ``(index, key)`` rows where about a third of the keys are ``hot`` and a third are null."""
    rng = Random(seed)
    return [
        (n, rng.choice(["hot", None, f"k{rng.randrange(30)}"])) for n in range(count)
    ]


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, all_keys_hot, how):
    facts = create_df(spark, "n int, key string", generate_skewed_rows(0, 300))
    lookup = create_df(
        spark, "key string, label int", [("hot", 1), (None, 2), ("k1", 3), ("zz", 4)]
    )
    assert collect_sorted(lookup_join(facts, lookup, "key", how)) == collect_sorted(
        facts.join(lookup, "key", how)
    )


def test_many_to_many_join_matches_standard_join(spark, all_keys_hot):
    left = create_df(spark, "a int, key string", generate_skewed_rows(1, 120))
    right = create_df(spark, "b int, key string", generate_skewed_rows(2, 60))
    assert collect_sorted(many_to_many_join(left, right, "key")) == collect_sorted(
        left.join(right, "key")
    )


def test_joins_distribute_hot_key_across_partitions(spark, all_keys_hot):
    facts = create_df(spark, "n int, key string", generate_skewed_rows(3, 3000))
    lookup = facts.select("key").distinct().withColumn("label", F.length("key"))
    assert largest_partition_share(facts.join(lookup, "key").where("label > 0")) > 0.5
    assert largest_partition_share(lookup_join(facts, lookup, "key")) < 0.2
    assert largest_partition_share(lookup_join(facts, lookup, "key", "left")) < 0.2
    other_facts = create_df(spark, "m int, key string", generate_skewed_rows(4, 60))
    assert largest_partition_share(many_to_many_join(facts, other_facts, "key")) < 0.2


def test_previous_value_propagates_across_all_null_partitions(spark, either_path):
    rng = Random(5)
    rows = [
        (key or "hot", n, n if rng.random() < 0.02 else None)
        for n, key in generate_skewed_rows(6, 400)
    ]
    expected, last_by_key = [], {}
    for key, n, value in rows:
        expected.append((key, n, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    shuffled_df = create_df(
        spark, "key string, n int, value int", rng.sample(rows, len(rows))
    )
    assert collect_sorted(
        with_previous(shuffled_df, ["key"], ["n"], "value", "previous")
    ) == sorted(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, either_path):
    values = Random(7).sample(range(10_000), 200)
    numbered_df = with_row_number(
        create_df(spark, "value int", zip(values)), ["value"], "number"
    )
    assert collect_sorted(numbered_df, "number", "value") == list(
        enumerate(sorted(values), 1)
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_matches_brute_force(spark, either_path, direction):
    rng = Random(8)

    def generate_timestamp():
        return (
            None
            if rng.random() < 0.1
            else RECEIVED_AT + timedelta(hours=rng.randrange(40))
        )

    probes = [(n, key, generate_timestamp()) for n, key in generate_skewed_rows(9, 300)]
    events = {(key, generate_timestamp()) for _, key in generate_skewed_rows(10, 40)}

    def find_nearest_event_time(key, probe_time):
        event_times = [
            time
            for event_key, time in events
            if key and probe_time and time and event_key == key
        ]
        if direction == "backward":
            return max(
                (time for time in event_times if time <= probe_time), default=None
            )
        return min((time for time in event_times if time >= probe_time), default=None)

    joined_df = as_of_join(
        create_df(spark, "n int, key string, at timestamp", probes),
        create_df(spark, "key string, time timestamp", events),
        "key",
        "at",
        "time",
        direction,
    )
    assert collect_sorted(joined_df) == [
        (n, key, probe_time, find_nearest_event_time(key, probe_time))
        for n, key, probe_time in probes
    ]
