"""Connected components by hooking and pointer jumping.

The algorithm follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components" (2019). The edge count never grows, and a chain of n nodes converges in about log n
iterations rather than n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.sources.scratch import release_scratch_tables, materialize_scratch_table


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    High-degree nodes do not overload a single task: minima are partially aggregated before the
    shuffle, and both sides of each join are read directly from files, which lets adaptive query
    execution split skewed partitions.
    """
    pointers = materialize_scratch_table(
        edges.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while True:
        pointers = _shortcut_pointers(pointers)
        if not pointers.agg(F.bool_or("moved")).first()[0]:
            return pointers.select("node", "root")


def _shortcut_pointers(pointers: DataFrame) -> DataFrame:
    """Point each node to its grandparent and reattach its other edges to its parent."""
    parents = materialize_scratch_table(
        pointers.groupBy("node").agg(F.min("root").alias("parent"))
    )
    endpoints = (
        pointers.join(parents, "node")
        .join(parents.toDF("root", "beyond"), "root", "left")
        .selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(beyond, root) AS other",
            "root != parent OR beyond IS NOT NULL AS moved",
        )
    )
    updated_pointers = materialize_scratch_table(
        endpoints.where("one != other")
        .groupBy(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
        .agg(F.bool_or("moved").alias("moved"))
    )
    release_scratch_tables(pointers, parents)
    return updated_pointers
