"""Keyed tables stored as date-partitioned Parquet and written one batch at a time::

    chat_messages/7-1f0c94ab/period=2026-06-18/part-00000.parquet
    _batches/0000000007.json

Tables are copy-on-write: a batch appends new rows and rewrites only the partitions with updated
rows, so a read is always a plain scan. The library never deletes stored data, so each batch writes
to new folders and then commits a marker listing the active ones. An uncommitted batch has no effect.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.times import local_date
from clicktill.operators.skew import key_set
from clicktill.schemas import CHANGE, UPDATE, Table, to_ddl
from clicktill.sources import markers
from clicktill.sources.files import Folder
from clicktill.sources.markers import INITIAL
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.tables import Tables, conform_to_schema, create_empty_df

# Number of days per partition. A store keeps the value it was first written with.
PARTITION_DAYS_SETTING = "spark.clicktill.partitionDays"
_DEFAULT_PARTITION_DAYS = 28
_PERIOD, _UNDATED = "period", "undated"

_writer_locks: dict[str, threading.RLock] = {}


class MergeResult(NamedTuple):
    """The rows written by a merge and the existing rows they replaced."""

    new: DataFrame
    replaced: DataFrame


class SnapshotReader:
    """Reads the tables as of the last committed batch."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark = spark
        self._folder = folder
        self.marker = markers.latest(folder)
        partition_days = spark.conf.get(
            PARTITION_DAYS_SETTING, str(_DEFAULT_PARTITION_DAYS)
        )
        self.marker.partition_days = self.marker.partition_days or int(partition_days)

    def has_table(self, table: Table) -> bool:
        return table.name in self.marker.folders

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            self._folder.resolve(path)
            for partition, paths in self.marker.folders.get(table.name, {}).items()
            if partitions is None or partition in partitions or partition == INITIAL
            for path in paths
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, including its lineage columns. A missing table reads as empty.

        If ``partitions`` is given, read only those partitions and any initial files.
        """
        return self._scan(table, self.folders(table, partitions))

    def partition_of(self, table: Table) -> Column:
        """Return each row's partition value, which is the start date of its period."""
        if table.dated_by is None:
            return F.lit(_UNDATED).alias(_PERIOD)
        day = _partition_date(table)
        period_start = F.date_sub(day, F.unix_date(day) % self.marker.partition_days)
        return F.coalesce(period_start.cast("string"), F.lit(_UNDATED)).alias(_PERIOD)

    def matching(
        self,
        table: Table,
        df: DataFrame,
        key_cols: Sequence[str] = (),
        *,
        at_most: int | None = None,
        keys_only: bool = False,
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key_cols`` (default: the table's key).

        Pass ``at_most``, an upper bound on the row count of ``df``, to avoid a counting pass.
        """
        key_cols = list(key_cols or table.key)
        stored, _ = self._look_up(table, df, key_cols, at_most, keys_only)
        return stored.select(*key_cols) if keys_only else stored

    def unseen(
        self, table: Table, df: DataFrame, at_most: int | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. See :meth:`matching` for ``at_most``."""
        existing_keys = self.matching(table, df, at_most=at_most, keys_only=True)
        return df.join(existing_keys, list(table.key), "left_anti")

    def _look_up(
        self,
        table: Table,
        df: DataFrame,
        key_cols: list[str],
        at_most: int | None,
        keys_only: bool = False,
    ) -> tuple[DataFrame, set[str]]:
        """Return the rows for :meth:`matching` and the partitions read in full to find them."""
        all_partitions = set(self.marker.folders.get(table.name, {}))
        if not self.folders(table):
            return self.read(table), all_partitions
        if table.key_fixes_date and key_cols == list(table.key):
            row_count, input_partitions, date_filter = self._dates_of(table, df)
            keys = key_set(df, key_cols, row_count)
            partitions = all_partitions & input_partitions
        else:
            keys = key_set(df, key_cols, at_most)
            date_filter = F.lit(True)
            # Partition pruning scans every stored key, so it only helps if other columns are needed.
            partitions = (
                all_partitions
                if keys_only
                else self._holding(table, keys, all_partitions)
            )
        return (
            self.read(table, partitions)
            .where(date_filter)
            .join(keys, key_cols, "left_semi"),
            partitions,
        )

    def _holding(self, table: Table, keys: DataFrame, candidates: set[str]) -> set[str]:
        """Prune the candidate partitions by ``keys``, scanning only the key and date columns."""
        if len(candidates) < 2:
            return candidates
        matched = self.read(table, candidates).join(keys, keys.columns, "left_semi")
        return {
            period
            for (period,) in matched.select(self.partition_of(table))
            .distinct()
            .collect()
        }

    def _dates_of(self, table: Table, df: DataFrame) -> tuple[int, set[str], Column]:
        """Return the row count and partitions of ``df``, and a date filter for predicate pushdown."""
        day = _partition_date(table)
        date_col = F.col(table.dated_by)
        by_partition = df.groupBy(self.partition_of(table))
        partition_stats = by_partition.agg(
            F.count("*"), F.min(day), F.max(day)
        ).collect()
        if not partition_stats:
            return 0, set(), F.lit(False)
        partitions, counts, min_dates, max_dates = zip(*partition_stats)
        if _UNDATED in partitions:
            return sum(counts), set(partitions), F.lit(True)
        bounds = min(min_dates), max(max_dates) + timedelta(days=1)
        if table.columns.get(table.dated_by) != "date":
            bounds = [datetime.combine(bound, time.min, UTC) for bound in bounds]
        return (
            sum(counts),
            set(partitions),
            (date_col >= bounds[0]) & (date_col < bounds[1]),
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.stored_columns)
        return self.spark.read.schema(to_ddl(table.stored_columns)).parquet(*folders)


class Batch(SnapshotReader):
    """A single job run that reads its own writes. Different tables may be written concurrently."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        super().__init__(spark, folder)
        self.counts: Counter[str] = Counter()

    def create(self, table: Table) -> None:
        self.marker.folders.setdefault(table.name, {})

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows whose keys are not yet in the table, and return them read back from storage."""
        return self._write(table, self._gathered(table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the rows that :meth:`read` returns for ``partitions`` with ``df``."""
        self._forget(table, partitions)
        return self.append(table, df)

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Like :meth:`replace`, for rows that were read from ``partitions`` and need no shuffle."""
        if INITIAL in self.marker.folders.get(table.name, {}):
            return self.replace(table, df, partitions)
        self._forget(table, partitions)
        return self._write(table, df)

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        at_most: int | None = None,
    ) -> MergeResult:
        """Call ``merge_fn`` on the matching stored rows and ``incoming``, then :meth:`apply` the result."""
        stored, partitions = self._look_up(table, incoming, list(table.key), at_most)
        return self.apply(table, merge_fn(stored, incoming), partitions)

    def update(self, table: Table, df: DataFrame) -> MergeResult:
        """Upsert ``df``, which must have one row per key."""
        return self.apply(table, df.withColumn(CHANGE, F.lit(UPDATE)))

    def apply(
        self, table: Table, changes: DataFrame, candidates: set[str] | None = None
    ) -> MergeResult:
        """Write a change set. Its ``change`` column marks the rows that may replace a stored row."""
        changes = truncate_lineage(
            conform_to_schema(changes, {**table.stored_columns, CHANGE: "string"})
        )
        row_count, update_count = changes.agg(
            F.count("*"), F.count_if(F.col(CHANGE) == UPDATE)
        ).first()
        new_rows = changes.drop(CHANGE)
        key_cols = list(table.key)
        if not update_count:
            if row_count:
                self.append(table, new_rows)
            return MergeResult(new_rows, new_rows.limit(0))
        keys = key_set(changes.where(F.col(CHANGE) == UPDATE), key_cols, update_count)
        all_partitions = set(self.marker.folders.get(table.name, {}))
        affected_partitions = self._holding(
            table, keys, all_partitions if candidates is None else candidates
        )
        stored = self.read(table, affected_partitions)
        unchanged = stored.join(keys, key_cols, "left_anti")
        self.rewrite(
            table,
            unchanged.unionByName(self._gathered(table, new_rows)),
            affected_partitions,
        )
        return MergeResult(new_rows, stored.join(keys, key_cols, "left_semi"))

    def _forget(self, table: Table, partitions: Collection[str] | None) -> None:
        partition_paths = self.marker.folders.get(table.name, {})
        for partition in (
            [*partition_paths] if partitions is None else [INITIAL, *partitions]
        ):
            partition_paths.pop(partition, None)

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value, splitting large partitions evenly."""
        with_period = conform_to_schema(df, table.stored_columns).select(
            "*", self.partition_of(table)
        )
        return (
            with_period.hint("rebalance", _PERIOD) if table.dated_by else with_period
        ).drop(_PERIOD)

    def _write(self, table: Table, df: DataFrame) -> DataFrame:
        path = f"{table.name}/{self.marker.number + 1}-{uuid4().hex[:8]}"
        with_period = conform_to_schema(df, table.stored_columns).select(
            "*", self.partition_of(table)
        )
        if table.dated_by:
            with_period = with_period.sortWithinPartitions(_PERIOD, table.dated_by)
        with_period.write.partitionBy(_PERIOD).parquet(self._folder.resolve(path))
        new_folders = [
            f"{path}/{name}" for name in self._folder.names(f"{path}/{_PERIOD}=*")
        ]
        self.create(table)
        for folder in new_folders:
            self.marker.folders[table.name].setdefault(
                folder.rpartition("=")[2], []
            ).append(folder)
        return self._scan(
            table, [self._folder.resolve(folder) for folder in new_folders]
        )


class Store:
    """The tables stored under one folder. Only one process may write to it at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def reader(self) -> SnapshotReader:
        """Return a reader for the latest snapshot.

        Missing tables read as empty, but a missing store raises so that a mistyped path is caught.
        """
        if not self.folder.exists("."):
            raise FileNotFoundError(f"there is no store at {self.folder.uri}")
        return SnapshotReader(self.spark, self.folder)

    def tables(self) -> Tables:
        """Return the business tables from a single consistent snapshot."""
        return Tables(self.reader().read)

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of a table."""
        return self.reader().read(table).select(*table.columns)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Open a batch and commit it unless the block raises. A lock serializes in-process writers."""
        with _writer_locks.setdefault(self.folder.uri, threading.RLock()):
            batch = Batch(self.spark, self.folder)
            yield batch
            markers.write_next(self.folder, batch.marker)

    def start_from(self, source: Store) -> Store:
        """Initialize a new store as a shallow clone of ``source``, whose files are only read."""
        snapshot = source.reader()
        with self.batch() as batch:
            for name in snapshot.marker.folders.keys() - batch.marker.folders.keys():
                paths = [
                    path
                    for paths in snapshot.marker.folders[name].values()
                    for path in paths
                ]
                batch.marker.folders[name] = {
                    INITIAL: [*map(source.folder.resolve, paths)]
                }
        return self

    def unused_paths(self) -> list[str]:
        """List the paths superseded by later batches, which the storage owner can delete."""
        unused = []
        for table, partitions in self.reader().marker.folders.items():
            all_paths = self.folder.names(f"{table}.parquet") + [
                f"{table}/{write_dir}/{partition}"
                for write_dir in self.folder.names(f"{table}/*")
                for partition in self.folder.names(
                    f"{table}/{write_dir}/{{{_PERIOD}=*,_temporary}}"
                )
            ]
            unused += sorted(set(all_paths).difference(*partitions.values()))
        return [self.folder.resolve(path) for path in unused]


def _partition_date(table: Table) -> Column:
    """Return each row's UTC date. Out-of-range dates become null to avoid spurious partitions."""
    is_date = table.columns.get(table.dated_by) == "date"
    day = F.col(table.dated_by) if is_date else local_date(table.dated_by, "UTC")
    return F.when(day.between(date(2000, 1, 1), date(2099, 12, 31)), day)
