"""Skew-safe, order-dependent operators that never send an unbounded group to a single task.

A plain window sends all rows of a key to one task. Unless a count shows that every key is small
enough for that, these operators range-partition the rows evenly so that a hot key spans many
partitions, run the window per partition, and carry one value across each partition boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktill.operators.frames import union_by_name
from clicktill.operators.skew import has_skewed_key
from clicktill.sources.scratch import truncate_lineage

_PARTITION_ID_COL = "_slice"


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name``: the last non-null ``value`` in preceding rows with the same ``keys``.

    Rows are sorted by ascending ``order``, which should be unique per key. Keys must not be null.
    """
    last_value = F.last(value, ignorenulls=True)
    if not has_skewed_key(df, keys):
        return df.withColumn(name, last_value.over(_preceding_rows_window(keys, order)))

    partitioned = _range_partition(df, [*keys, *order])
    window_keys = [*keys, _PARTITION_ID_COL]
    # One row per partition: the last value from earlier partitions, joined only to its own key.
    keyed_value = F.struct(*keys, F.col(value).alias("_inherited"))
    sort_key = F.when(F.col(value).isNotNull(), F.struct(*keys, *order))
    boundary_values = (
        partitioned.groupBy(_PARTITION_ID_COL)
        .agg(F.max_by(keyed_value, sort_key).alias("closing"))
        .select(
            _PARTITION_ID_COL,
            F.last("closing", True)
            .over(_preceding_rows_window([], [_PARTITION_ID_COL]))
            .alias("carried"),
        )
        .select(_PARTITION_ID_COL, "carried.*")
    )
    return (
        partitioned.join(F.broadcast(boundary_values), window_keys, "left")
        .withColumn(
            name,
            F.coalesce(
                last_value.over(_preceding_rows_window(window_keys, order)),
                "_inherited",
            ),
        )
        .select(*df.columns, name)
    )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add column ``name``: a global 1-based row number by ascending ``order`` (must be unique)."""
    partitioned = _range_partition(df, order)
    partition_sizes = dict(partitioned.groupBy(_PARTITION_ID_COL).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.get(F.lit(np.fromiter(offsets, np.int64)), F.col(_PARTITION_ID_COL))
    local_row_number = F.row_number().over(
        Window.partitionBy(_PARTITION_ID_COL).orderBy(*order)
    )
    return partitioned.select(*df.columns, (offset + local_row_number).alias(name))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    direction: Literal["backward", "forward"],
) -> DataFrame:
    """Left join each probe row to the event with the same key that is nearest in time.

    ``backward`` matches at or before the probe's timestamp, ``forward`` at or after it. ``events``
    must be unique per key and timestamp. Null keys and timestamps never match. Both sides are
    unioned into one timeline, so the cost is a sort, however many pairs a key would produce.
    """
    sign = {"backward": 1, "forward": -1}[direction]
    row_hash = F.xxhash64(*probes.columns)
    # Salt probes with a null key or timestamp into separate groups so that they match nothing.
    null_salt = F.when(F.col(key).isNull() | F.col(probe_time_col).isNull(), row_hash)
    timeline = union_by_name(
        events.dropna(subset=[key, event_time_col]).select(
            F.struct(key, F.lit(None).cast("bigint").alias("apart")).alias("_line"),
            (F.unix_micros(event_time_col) * sign).alias("_time"),
            F.struct(*(name for name in events.columns if name != key)).alias("_event"),
        ),
        probes.select(
            "*",
            F.struct(key, null_salt.alias("apart")).alias("_line"),
            (F.unix_micros(probe_time_col) * sign).alias("_time"),
            row_hash.alias("_probe"),
        ),
    )
    # Events have a null `_probe`, so they sort before probes with the same timestamp.
    order = ["_time", "_probe"]
    matched = with_previous(
        truncate_lineage(timeline), ["_line"], order, "_event", "_match"
    )
    return matched.where(F.col("_probe").isNotNull()).select(
        *probes.columns, "_match.*"
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range boundaries are non-deterministic across evaluations; checkpoint to keep them stable.
    return truncate_lineage(
        df.repartitionByRange(*order).withColumn(
            _PARTITION_ID_COL, F.spark_partition_id()
        )
    )
