"""An append-only archive of raw chat payloads, which can be replayed as a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import total
from clicktill.functions.times import local_date
from clicktill.operators.quarantine import corrupt_record_text
from clicktill.schemas import CHAT_PAYLOADS, to_ddl
from clicktill.sources.feeds import stream_feed
from clicktill.streaming.runner import CATCH_UP, StreamOptions


def archive_payloads(
    spark: SparkSession, chat_dir: str, archive_dir: str, pace: StreamOptions = CATCH_UP
) -> None:
    """Archive every payload exactly once, even if malformed, partitioned by UTC arrival date."""
    payloads = stream_feed(spark, CHAT_PAYLOADS, chat_dir, pace.max_files)
    records = payloads.select(
        "payload_id",
        "received_at",
        F.coalesce(corrupt_record_text(payloads), "payload").alias("payload"),
        local_date("received_at", "UTC").alias("arrival_date"),
    )
    writer = pace.set_trigger(
        records.writeStream.format("parquet").partitionBy("arrival_date")
    )
    writer.start(
        archive_dir, checkpointLocation=f"{archive_dir}/_checkpoint"
    ).awaitTermination()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived payloads. Filter on ``arrival_date`` for partition pruning."""
    schema = to_ddl({**CHAT_PAYLOADS.columns, "arrival_date": "date"})
    return spark.read.schema(schema).parquet(archive_dir)


def describe_archive(archive: DataFrame) -> DataFrame:
    """Return total, null and distinct payload counts, bytes and time range per arrival date."""
    return archive.groupBy("arrival_date").agg(
        F.count("*").alias("payloads"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        # Count distinct SHA-256 hashes to avoid shuffling the full payloads.
        F.count_distinct(F.unhex(F.sha2("payload", 256))).alias("distinct_payloads"),
        total(F.octet_length("payload")).alias("payload_bytes"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
