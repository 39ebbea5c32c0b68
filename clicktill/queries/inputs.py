"""Locate and read the tables and feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.chat import parse_chat
from clicktill.operators.history import parse_history
from clicktill.operators.insights import parse_insights
from clicktill.operators.quarantine import filter_accepted
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    HISTORY_PAGES,
    INSIGHT_PAGES,
    MONEY,
    Feed,
    Table,
)
from clicktill.sources.feeds import FeedFolders, read_feed
from clicktill.sources.scratch import new_scratch_path
from clicktill.sources.store import Store
from clicktill.sources.tables import Tables


def get_source_path(data_dir: str, source: Feed | Table) -> str:
    return f"{data_dir}/{source.name}.parquet"


def get_feed_folders(data_dir: str) -> FeedFolders:
    feeds = CHAT_PAYLOADS, CRM_PAYLOADS, HISTORY_PAGES, INSIGHT_PAGES
    return FeedFolders(*(get_source_path(data_dir, feed) for feed in feeds))


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Store(spark, data_dir).tables()


def read_landed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_feed(spark, feed, get_source_path(data_dir, feed))


def read_chat_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_chat(read_landed_feed(spark, data_dir, CHAT_PAYLOADS))


def read_history_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_history(read_landed_feed(spark, data_dir, HISTORY_PAGES))


def read_insight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(
        parse_insights(read_landed_feed(spark, data_dir, INSIGHT_PAGES))
    )


def create_working_store(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch store initialized from the tables in ``data_dir`` and return its URI."""
    return (
        Store(spark, new_scratch_path(spark, "store"))
        .start_from(Store(spark, data_dir))
        .folder.uri
    )


def read_store_table(spark: SparkSession, store_dir: str, table: Table) -> DataFrame:
    """Read a stored table, casting monetary columns to bigint to match the reports."""
    money_casts = {
        name: F.col(name).cast("bigint")
        for name, dtype in table.columns.items()
        if dtype == MONEY
    }
    return Store(spark, store_dir).read(table).withColumns(money_casts)
