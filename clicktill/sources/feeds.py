"""Batch and streaming readers for raw feeds.

Paths ending in ``.json`` or ``.jsonl`` are read as JSON Lines, and all others as Parquet. A path
may be a single file or a directory, optionally partitioned (e.g. ``account_id=123/``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clicktill.schemas import RECEIPT_COLUMNS, Feed, Table, to_ddl
from clicktill.sources.files import Folder

# Holds the raw text of JSON records that do not match the schema. Absent from Parquet feeds.
CORRUPT_RECORD_COLUMN = "unreadable_line"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class FeedFolders(NamedTuple):
    """Landing directories for the four raw feeds."""

    chat_dir: str
    crm_dir: str
    history_dir: str
    insights_dir: str


def read_feed(spark: SparkSession, feed: Feed | Table, path: str) -> DataFrame:
    """Read all records at ``path`` as a batch DataFrame."""
    return _load(spark.read, feed, path, _is_json(path))


def stream_feed(
    spark: SparkSession, feed: Feed | Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Read ``path`` as a stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source_path = path
    if Folder(spark, path).is_file():
        # The streaming file source rejects a file path, but accepts a glob matching only that file.
        parent, separator, filename = path.rpartition("/")
        source_path = f"{parent}{separator}{{{filename}}}"
    return _load(reader, feed, source_path, _is_json(path))


def land_feed(df: DataFrame, feed: Feed, path: str) -> None:
    """Append rows to a landing directory in the layout that the readers expect."""
    writer = df.select(*feed.columns).write.mode("append").partitionBy(*feed.folders)
    if _is_json(path):
        writer.json(path, timestampFormat=JSON_TIMESTAMP_FORMAT)
    else:
        writer.parquet(path)


def _is_json(path: str) -> bool:
    return path.rstrip("/").endswith((".json", ".jsonl"))


def _load(
    reader: DataFrameReader | DataStreamReader,
    feed: Feed | Table,
    path: str,
    is_json: bool,
) -> DataFrame:
    if not is_json:
        return reader.schema(to_ddl(feed.columns)).parquet(path)
    schema = to_ddl({**feed.columns, CORRUPT_RECORD_COLUMN: "string"})
    df = reader.schema(schema).json(
        path, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    if set(RECEIPT_COLUMNS) <= set(feed.columns):
        # A payload missing its ID or timestamp cannot be ordered by arrival, so mark it corrupt.
        is_missing_metadata = (
            F.col("payload_id").isNull() | F.col("received_at").isNull()
        )
        corrupt_json = F.when(is_missing_metadata, F.to_json(F.struct(*feed.columns)))
        df = df.withColumn(
            CORRUPT_RECORD_COLUMN, F.coalesce(CORRUPT_RECORD_COLUMN, corrupt_json)
        )
    # Partition paths cannot distinguish '' from null. These columns are never null, so restore ''.
    partition_columns = feed.folders if isinstance(feed, Feed) else ()
    return df.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in partition_columns}
    )
