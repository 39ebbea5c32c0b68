"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktill.sources.scratch import materialize_scratch_table

_PARTITION_ID_COL = "_slice"


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each keyword argument, sorted by ``order_by`` ascending.

    Rows are evenly range-partitioned, so a hot key in the leading column spans many partitions.
    Only one row of sums per partition is gathered and broadcast. Tied rows are accumulated
    sequentially. Range sampling scans the input twice, so it should be cheap to read.
    """
    # Range boundaries vary between evaluations, so materialize to keep the partition ids stable.
    repartitioned = df.repartitionByRange(*order_by)
    materialized = materialize_scratch_table(
        repartitioned.withColumn(_PARTITION_ID_COL, F.spark_partition_id())
    )
    preceding_partitions = Window.orderBy(_PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = materialized.groupBy(_PARTITION_ID_COL).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_partitions).alias(name) for name in values)
    )
    prefix_sums = {
        name: F.zeroifnull(F.col("_carried")[name])
        + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    return (
        materialized.join(
            F.broadcast(sums.select(_PARTITION_ID_COL, offsets.alias("_carried"))),
            _PARTITION_ID_COL,
        )
        .withColumns(prefix_sums)
        .drop(_PARTITION_ID_COL, "_carried")
    )
