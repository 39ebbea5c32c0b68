"""Sort-based exact deduplication that compares full content instead of relying on hash equality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.llm.documents import DOC_KEY, doc_key
from clicktill.sources.scratch import materialize_scratch_table

# Range partition keys are sampled into memory, so use only a prefix of this length plus a hash.
_SPLITTER_BYTES = 64


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to one space, treating null as an empty string."""
    return F.coalesce(F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "), F.lit(""))


def find_exact_duplicates(
    docs_df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a deduplication plan for texts that are identical after :func:`normalise_whitespace`.

    Texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
    adjacent, and each text is compared in full with the previous one. The ID is part of the range
    key, so a very large group is spread across tasks. Runs at batch boundaries are merged
    afterwards.

    Returns one row per input row with its ID, ``keep_id`` (the group's smallest ID),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalized text) and ``doc_key``. Null and
    empty texts form one group. A null ID is kept only if its group has no non-null ID. Duplicate
    rows are counted individually, and exactly one row per group is marked ``kept``. Texts are
    compared in full regardless of length. Empty input produces no rows.
    """
    texts_df = docs_df.select(
        doc_key(id_col, text_col).alias(DOC_KEY),
        normalise_whitespace(text_col).cast("binary").alias("bytes"),
    )
    sorted_df = (
        texts_df.withColumn("opening", F.substring("bytes", 1, _SPLITTER_BYTES))
        .withColumn("remainder", F.xxhash64("bytes"))
        .repartitionByRange("opening", "remainder", DOC_KEY)
        .sortWithinPartitions("opening", "remainder", "bytes", DOC_KEY)
        .withColumn("text_sha256", F.sha2("bytes", 256))
        .withColumn("place", F.monotonically_increasing_id())
    )
    key_type = texts_df.schema[DOC_KEY].dataType.simpleString()
    schema = f"""{DOC_KEY} {key_type}, text_sha256 string, place bigint, group_size bigint,
        leader struct<{DOC_KEY}: {key_type}, place: bigint>, at_edge boolean, edge_bytes binary"""
    runs_df = materialize_scratch_table(
        sorted_df.drop("opening").mapInArrow(_label_duplicate_runs, schema)
    )
    return (
        runs_df.where(~F.col("at_edge"))
        .unionByName(_merge_duplicate_runs(runs_df.where("at_edge")))
        .select(
            F.col(DOC_KEY)["id"].alias(id_col),
            F.col("leader")[DOC_KEY]["id"].alias("keep_id"),
            "group_size",
            (F.col("place") == F.col("leader.place")).alias("kept"),
            "text_sha256",
            DOC_KEY,
        )
    )


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each sorted row with the first row (``leader``) and size of its run of duplicates.

    Runs that may cross a batch boundary retain their text so they can be merged later.
    """
    for batch in batches:
        texts = batch["bytes"]
        hashes = batch["remainder"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        )
        run_ids = np.cumsum(is_run_start) - 1
        at_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        leaders = (
            batch.select([DOC_KEY, "place"])
            .filter(pa.array(is_run_start))
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (DOC_KEY, "text_sha256", "place")},
                "group_size": np.bincount(run_ids)[run_ids],
                "leader": leaders.take(run_ids),
                "at_edge": at_boundary,
                "edge_bytes": texts.take(
                    pa.array(
                        np.arange(len(run_ids)), mask=~(is_run_start & at_boundary)
                    )
                ),
            }
        )


def _merge_duplicate_runs(boundary_df: DataFrame) -> DataFrame:
    """Merge runs with identical text into one group, comparing one copy of the text per run."""
    runs_df = boundary_df.where(F.col("edge_bytes").isNotNull())
    groups_df = runs_df.groupBy("edge_bytes").agg(
        F.min("leader").alias("first"), F.sum("group_size").alias("total")
    )
    merged_df = (
        runs_df.select("leader", "edge_bytes")
        .join(groups_df, "edge_bytes")
        .drop("edge_bytes")
    )
    return (
        boundary_df.join(materialize_scratch_table(merged_df), "leader")
        .withColumns({"leader": F.col("first"), "group_size": F.col("total")})
        .drop("first", "total")
    )
