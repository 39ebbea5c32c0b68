"""Partition an ordered corpus into contiguous shards, minimising the maximum shard size."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicktill.llm.arrays import make_struct_array
from clicktill.llm.documents import DOC_KEY, doc_key, join_documents
from clicktill.llm.totals import with_prefix_sums
from clicktill.sources.scratch import materialize_scratch_table


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    record_bytes: int = 16,
    order_col: str | None = None,
    page_bytes: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign rows to ``n_shards`` contiguous shards, minimising the largest shard's size in bytes.

    A row's size is its text's UTF-8 length plus ``record_bytes``. Identical texts form a group that
    is never split and is ordered by its minimum ``order_col`` (the id by default). Spark computes
    each group's byte offset, then a binary search with a greedy feasibility check finds the minimum
    capacity. The search only collects about one page of groups around each boundary, with at most
    ``page_bytes / record_bytes`` groups per page. Within that capacity, shard sizes are balanced on
    a best-effort basis.

    Returns one row per input row with its id, ``size``, ``text_crc32``, ``shard``, ``slot`` (both
    zero-based) and ``doc_key``. Null texts are treated as empty, and null ids sort last. An
    oversized text or group raises the capacity to its own size. Ties are broken by id. Duplicate
    rows each get a slot. If there are too few groups, the trailing shards stay empty. Empty input
    produces empty output.
    """
    if n_shards < 1 or record_bytes < 1:
        raise ValueError("shards and record_bytes must be positive")
    text_bytes = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sort_cols = [F.col(order_col).alias("order")] if order_col else []
    doc_stats = materialize_scratch_table(
        docs.select(
            F.struct(*sort_cols, doc_key(id_col, text_col).alias(DOC_KEY)).alias(
                "place"
            ),
            F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
            (F.length(text_bytes).cast("bigint") + record_bytes).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
        )
    )
    group_keys = materialize_scratch_table(
        doc_stats.groupBy("digest").agg(F.min("place").alias("leader"))
    )
    doc_offsets = with_prefix_sums(
        doc_stats.join(group_keys, "digest").drop("digest"),
        ["leader", "place"],
        start=F.col("size"),
        row=F.lit(1),
    )
    groups = doc_offsets.groupBy("leader").agg(
        F.min("start").alias("start"),
        F.sum("size").alias("size"),
        F.min("row").alias("row"),
        F.count("*").alias("rows"),
    )
    shard_starts = np.array(
        _find_shard_starts(
            materialize_scratch_table(groups.drop("leader")), n_shards, page_bytes
        )
    )

    def assign_shards(row_numbers: pa.Array) -> pa.Array:
        shard = np.searchsorted(shard_starts, row_numbers, "right") - 1
        return make_struct_array(
            shard=shard.astype(np.int32),
            slot=row_numbers.to_numpy() - shard_starts[shard],
        )

    return (
        doc_offsets.withColumn(DOC_KEY, F.col("place")[DOC_KEY])
        .withColumn("seat", F.arrow_udf(assign_shards, "shard int, slot bigint")("row"))
        .select(
            F.col(DOC_KEY)["id"].alias(id_col), "size", "text_crc32", "seat.*", DOC_KEY
        )
    )


def write_shards(
    plan: DataFrame,
    docs: DataFrame,
    path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Join a shard plan to its documents and write them with :func:`write_by_shard`."""
    write_by_shard(join_documents(plan, docs, id_col=id_col, text_col=text_col), path)


def write_by_shard(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _Layout:
    """Byte-offset index of the collected groups. Any offset outside them is assumed a valid cut."""

    def __init__(self, total: int, n_rows: int) -> None:
        self.total = total
        self.row_at = {0: 0, total: n_rows}
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, groups: Sequence[Row]) -> None:
        for start, size, first_row, n_rows in groups:
            self._ends[start] = start + size
            self.row_at.update({start: first_row, start + size: first_row + n_rows})
        self._starts = sorted(self._ends)

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate cut points at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect_left(self._starts, offset) - 1
        if index >= 0 and offset < self._ends[self._starts[index]]:
            return self._starts[index], self._ends[self._starts[index]]
        return offset, offset

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Check whether the corpus fits when each shard is filled greedily up to ``capacity``."""
        offset = 0
        for _ in range(n_shards):
            offset = self.cuts_around(offset + capacity)[0]
        return offset == self.total


def _find_shard_starts(groups: DataFrame, n_shards: int, page_bytes: int) -> list[int]:
    """Return the first row number of each shard.

    Allowing cuts anywhere in uncollected ranges can only underestimate the capacity, so it is the
    true minimum once every cut falls on a real group boundary. Until then, the pages around
    unverified cuts are collected and the search is repeated.
    """
    layout = _Layout(
        *(n or 0 for n in groups.agg(F.sum("size"), F.sum("rows")).first())
    )
    largest_groups = groups.orderBy(F.desc("size"), "start").limit(n_shards).collect()
    layout.learn(largest_groups)
    oversized = _find_oversized_groups(largest_groups, layout.total, n_shards)
    pages = F.expr(f"sequence(start div {page_bytes}, (start + size) div {page_bytes})")
    paged_groups = groups.withColumn("page", F.explode(pages))
    while True:
        capacity = bisect_left(
            range(layout.total), True, key=lambda c: layout.fits(c, n_shards)
        )
        cuts = _find_balanced_cuts(layout, capacity, n_shards, oversized)
        unverified_cuts = [cut for cut in cuts if cut not in layout.row_at]
        if not unverified_cuts:
            return [layout.row_at[cut] for cut in cuts]
        page_ids = {
            round(cut / page_bytes) - delta
            for cut in unverified_cuts
            for delta in (0, 1)
        }
        layout.learn(
            paged_groups.where(f"page IN {tuple(page_ids)}").drop("page").collect()
        )


def _find_oversized_groups(
    largest_groups: Sequence[Row], total: int, n_shards: int
) -> list[Row]:
    """Return, in corpus order, groups that fill an average shard once larger ones are excluded."""
    oversized = []
    for group in largest_groups:
        if group.size * (n_shards - len(oversized)) < total:
            break
        oversized.append(group)
        total -= group.size
    return sorted(oversized)


def _find_balanced_cuts(
    layout: _Layout, capacity: int, n_shards: int, oversized: Sequence[Row]
) -> list[int]:
    """Return shard start offsets that split the remaining bytes as evenly as ``capacity`` allows.

    Filling greedily would leave most shards empty whenever one huge group sets the capacity.
    """
    min_cuts = [layout.total]
    for _ in range(n_shards - 1):
        min_cuts.append(layout.cuts_around(min_cuts[-1] - capacity)[1])
    oversized_ends = [group.start + group.size for group in oversized]
    oversized_bytes = list(
        accumulate((group.size for group in reversed(oversized)), initial=0)
    )
    cuts = [0]
    for shards_left in range(n_shards - 1, 0, -1):
        start = cuts[-1]
        oversized_left = len(oversized) - bisect_right(oversized_ends, start)
        target_size = (layout.total - start - oversized_bytes[oversized_left]) // max(
            shards_left + 1 - oversized_left, 1
        )
        target_cut = start + max(target_size, 1)
        before, after = layout.cuts_around(target_cut)
        nearest = (
            before
            if before > start and target_cut - before <= after - target_cut
            else after
        )
        max_cut = layout.cuts_around(start + capacity)[0]
        cuts.append(min(max(nearest, min_cuts[shards_left]), max_cut))
    return cuts
