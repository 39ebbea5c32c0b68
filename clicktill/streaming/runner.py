"""Write a stream to a store with exactly-once processing of each micro-batch."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clicktill.sources.store import Batch, Store

log = logging.getLogger(__name__)

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options. By default, process all available data and stop."""

    every: str | None = None
    """If set, keep running and poll for new files at this interval, such as ``"1 minute"``."""

    max_files: int = 10_000
    """Maximum files per feed in each micro-batch. Remaining files go to later batches."""

    def set_trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)


CATCH_UP = StreamOptions()


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Batch, DataFrame], object],
    options: StreamOptions,
    after_batch: Callable[[int], object] = lambda batch_id: None,
) -> Counter[str]:
    """Commit each micro-batch as one store batch, and return the total counts when the stream ends.

    The checkpoint is kept in the store under ``name``. Spark may replay the last micro-batch on
    restart; if the store's marker already records its id, it was committed and is skipped.
    """
    checkpoint = f"_streams/{name}"
    total_counts: Counter[str] = Counter()

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint gets a new stream id, so its batch ids cannot collide with earlier ones.
        stream_id = json.loads(store.folder.read_text(f"{checkpoint}/metadata"))["id"]
        with store.batch() as batch, _inherit_aqe_setting(
            store.spark, batch_df.sparkSession
        ):
            if batch_id > batch.marker.last_batches.get(stream_id, -1):
                process_batch(batch, batch_df)
                batch.marker.last_batches[stream_id] = batch_id
            else:
                # Stateful operators only commit their state when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
        total_counts.update(batch.counts)
        log.info("%s batch %d: %s", name, batch_id, dict(batch.counts))
        after_batch(batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    query = options.set_trigger(writer).start(
        checkpointLocation=store.folder.resolve(checkpoint)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return total_counts


@contextmanager
def _inherit_aqe_setting(
    spark: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the main session's AQE setting to the streaming session.

    Stateful streams disable adaptive query execution, but queries on their output can still use it.
    """
    previous_value = stream_session.conf.get(_AQE_SETTING)
    stream_session.conf.set(_AQE_SETTING, spark.conf.get(_AQE_SETTING))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_SETTING, previous_value)
