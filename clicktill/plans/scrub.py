"""Apply erasure requests to the raw feeds retained for replay by writing scrubbed copies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.frames import union_by_name
from clicktill.operators.scrub import (
    find_items_to_erase,
    scrub_chat,
    scrub_crm,
    scrub_history,
    with_chat_items,
    with_crm_items,
    with_history_items,
)
from clicktill.operators.skew import lookup_join
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    HISTORY_PAGES,
    THREAD_LOOKUPS,
    Feed,
)
from clicktill.session import run_concurrently
from clicktill.sources.feeds import read_feed
from clicktill.sources.scratch import materialize_scratch_table
from clicktill.sources.tables import conform_to_schema

_SCRUBBERS = {
    CHAT_PAYLOADS: scrub_chat,
    CRM_PAYLOADS: scrub_crm,
    HISTORY_PAGES: scrub_history,
}
_ITEM_PARSERS = {
    CHAT_PAYLOADS: with_chat_items,
    CRM_PAYLOADS: with_crm_items,
    HISTORY_PAGES: with_history_items,
}
_COUNT_COLUMNS = {"erased": "bigint", "kept": "bigint"}


def scrub_feeds(
    spark: SparkSession,
    chat_dir: str,
    crm_dir: str,
    history_dir: str,
    lookups_dir: str,
    output_dir: str,
    requests: DataFrame,
) -> DataFrame:
    """Write the four feeds to ``output_dir`` as ``<feed>.parquet``, without the requested psids.

    Deleting the source feeds is left to their owner. Each output feed is read back, and the job
    fails if any requested psid remains. If interrupted, rerun it with a new output directory.

    Returns the ``erased`` and ``kept`` item counts and ``payload`` per chat, CRM and history row.
    """
    requested = materialize_scratch_table(requests.select("psid").dropna().distinct())
    lookups = read_feed(spark, THREAD_LOOKUPS, lookups_dir)
    retained_lookups = lookup_join(lookups, requested, "psid", "left_anti")
    written = _write(retained_lookups, THREAD_LOOKUPS, output_dir)
    _assert_no_remaining_psids(written.join(requested, "psid"), THREAD_LOOKUPS)
    count = requested.count()
    steps = [
        partial(
            _scrub_feed,
            read_feed(spark, feed, feed_dir),
            feed,
            requested,
            count,
            output_dir,
        )
        for feed, feed_dir in zip(_SCRUBBERS, (chat_dir, crm_dir, history_dir))
    ]
    return union_by_name(*run_concurrently(spark, steps))


def _scrub_feed(
    rows: DataFrame, feed: Feed, requested: DataFrame, count: int, output_dir: str
) -> DataFrame:
    scrubbed = conform_to_schema(
        _SCRUBBERS[feed](rows, requested, count), {**feed.columns, **_COUNT_COLUMNS}
    )
    written = _write(scrubbed, feed, output_dir)
    _assert_no_remaining_psids(
        find_items_to_erase(_ITEM_PARSERS[feed](written), requested, count), feed
    )
    payloads = conform_to_schema(written, {"payload_id": "bigint", "payload": "string"})
    return payloads.join(
        scrubbed.select("payload_id", *_COUNT_COLUMNS), "payload_id"
    ).select(F.lit(feed.name).alias("feed"), "payload_id", *_COUNT_COLUMNS, "payload")


def _write(rows: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    path = f"{output_dir}/{feed.name}.parquet"
    rows.select(*feed.columns).write.parquet(path)
    return read_feed(rows.sparkSession, feed, path)


def _assert_no_remaining_psids(remaining: DataFrame, feed: Feed) -> None:
    # count() scans all files in parallel, whereas isEmpty() would scan them a few at a time.
    if remaining.count():
        raise RuntimeError(f"requested psids remain in the cleaned {feed.name}")
