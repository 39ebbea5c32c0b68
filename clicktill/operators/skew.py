"""Joins that stay balanced when the join key is skewed.

Hot keys are common here: a page is the sender of all its replies, POS systems use one placeholder
phone for anonymous orders, and many people paste the hotline number into their chat. Adaptive query
execution splits a skewed join only if both sides come directly from a shuffle, which a freshly
aggregated side does not, so these joins salt their keys explicitly. Salting only redistributes
rows; results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.sources.scratch import materialize_scratch_table

ROWS_PER_TASK_SETTING = "spark.clicktill.hotKeyRows"
_DEFAULT_ROWS_PER_TASK = 200_000

# Broadcast threshold for a table of keys, as a multiple of the rows-per-task limit.
_BROADCAST_TASKS = 5


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key exceeds the rows-per-task limit. Runs a count over the key columns."""
    return (
        not df.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_task(df))
        .isEmpty()
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few input splits, ahead of expensive per-row work.

    ``df`` should come directly from a scan. It is returned unchanged if it has enough splits.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or 2 * df.rdd.getNumPartitions() > parallelism
        or not df.inputFiles()
    ):
        return df
    return df.repartition(parallelism)


def key_set(
    df: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Select the keys for a semi or anti join, broadcasting a small set to avoid a shuffle.

    ``row_count`` is the number of rows, or an upper bound on it, if the caller knows one.
    """
    keys = df.select(*key)
    should_broadcast = _can_broadcast(
        keys, keys.count() if row_count is None else row_count
    )
    return F.broadcast(keys) if should_broadcast else keys.distinct()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counted_in: DataFrame | None = None,
    may_skew: bool = True,
) -> DataFrame:
    """Join ``facts``, which may be skewed, with ``lookup``, which has about one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Without skew this is a plain
    join. Otherwise hot keys are salted across several tasks, and only their lookup rows are
    replicated. The salt is a row hash, so the fact rows should not all be identical.

    Detecting skew takes a pass over ``facts``. If they are expensive to compute, pass a cheaper
    table as ``counted_in``, with at least as many rows for every key. Set ``may_skew=False`` to
    skip detection when it is already known that no key can overload a task.
    """
    skew_source = facts if counted_in is None else counted_in
    if not (may_skew and has_skewed_key(skew_source, [key])):
        return facts.join(lookup, key, how)
    return _salted_join(
        facts,
        lookup,
        _find_skewed_keys(skew_source, key, rows_per_task(facts)),
        key,
        how,
    )


def make_size_aware_lookup(
    lookup: DataFrame, key: str, row_count: int, how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`lookup_join` that broadcasts ``lookup`` if its ``row_count`` is small."""
    if _can_broadcast(lookup, row_count):
        return lambda facts: lookup_join(
            facts, F.broadcast(lookup), key, how, may_skew=False
        )
    return lambda facts: lookup_join(facts, lookup, key, how)


def make_reusable_lookup(
    facts: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build an inner :func:`lookup_join` for loops that counts keys once, not on every iteration.

    Each lookup passed to the returned function must have exactly one row per key of ``facts``.
    """
    threshold = rows_per_task(facts)
    num_keys, max_rows_per_key = (
        facts.groupBy(key).count().agg(F.count("*"), F.max("count")).first()
    )
    if num_keys <= threshold:
        return lambda lookup: facts.join(F.broadcast(lookup), key)
    if max_rows_per_key <= threshold:
        return lambda lookup: facts.join(lookup, key)
    skewed_keys = _find_skewed_keys(facts, key, threshold)
    return lambda lookup: _salted_join(facts, lookup, skewed_keys, key, "inner")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, returning every matching pair.

    Salting both sides splits a hot key's matches into a grid of blocks, each small enough for one
    task. Both sides are always shuffled, as even small inputs can produce too many matches for one.
    """
    block_size = math.isqrt(rows_per_task(left))
    left_skewed_keys = _find_skewed_keys(left, key, block_size)
    right_skewed_keys = _find_skewed_keys(right, key, block_size)
    left = _replicate_across_salts(
        _add_salt(left, left_skewed_keys, key, "_row"),
        right_skewed_keys,
        key,
        "_column",
    )
    right = _replicate_across_salts(
        _add_salt(right, right_skewed_keys, key, "_column"),
        left_skewed_keys,
        key,
        "_row",
    )
    join_keys = [key, "_row", "_column"]
    num_partitions = _num_shuffle_partitions(left)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _can_broadcast(df: DataFrame, row_count: int) -> bool:
    return row_count <= _BROADCAST_TASKS * rows_per_task(df)


def _find_skewed_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return keys with more than ``threshold`` rows, with their salt bucket count in ``_shares``.

    The result is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    # Cap the buckets: a few per task balance a key as well as more would, with less replication.
    num_buckets = F.least(
        F.ceil(F.col("count") / threshold), F.lit(16 * _num_shuffle_partitions(df))
    ).alias("_shares")
    return materialize_scratch_table(
        counts.where(F.col("count") > threshold).select(key, num_buckets)
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, skewed_keys: DataFrame, key: str, how: str
) -> DataFrame:
    salted_facts = _add_salt(facts, skewed_keys, key, "_salt")
    replicated_lookup = _replicate_across_salts(lookup, skewed_keys, key, "_salt")
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _salt_bucket_count() -> Column:
    return F.coalesce("_shares", F.lit(1))


def _add_salt(
    df: DataFrame, skewed_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Assign each row to a salt bucket of its key by hash, so task retries are deterministic."""
    row_hash = F.xxhash64(*df.columns)
    # Null keys never match, so they can go to any partition.
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, _salt_bucket_count())
    )
    return df.join(skewed_keys, key, "left").withColumn(salt_col, salt).drop("_shares")


def _replicate_across_salts(
    df: DataFrame, skewed_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Replicate each row to every salt bucket of its key."""
    all_salts = F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1))
    return (
        df.join(skewed_keys, key, "left")
        .withColumn(salt_col, all_salts)
        .drop("_shares")
    )
