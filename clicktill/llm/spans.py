"""Utilities for word spans, where ``start`` is zero-based and ``end`` is exclusive."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktill.llm.arrays import lengths_to_offsets
from clicktill.llm.words import iter_word_chunks, make_text_udf

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. Null input returns an empty array."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a start after the previous end marks a gap.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.coalesce(
        F.transform(F.array(bounds), merge)[0], F.array().cast(SPANS_SCHEMA)
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by already merged spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def remove_spans(text: Column, spans: Column, rule: bytes) -> Column:
    """Remove each merged span, from its first word to its last, leaving other text unchanged."""
    has_spans = F.size(spans) > 0
    cleaned = make_text_udf(partial(_remove_spans_batch, rule), "string")(
        F.when(has_spans, text), spans
    )
    return F.when(has_spans, cleaned).otherwise(text)


def _remove_spans_batch(rule: bytes, texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    counts = span_lists.value_lengths().to_numpy()
    starts, ends = _span_byte_offsets(
        rule, texts, np.repeat(np.arange(len(texts)), counts), span_lists
    )
    offsets = lengths_to_offsets(counts).tolist()
    results = []
    for text, lo, hi in zip(
        texts.cast(pa.large_binary()).to_pylist(), offsets, offsets[1:]
    ):
        gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        results.append(text and b"".join(text[start:end] for start, end in gaps))
    return pa.array(results, pa.binary()).view(pa.string())


def _span_byte_offsets(
    rule: bytes, texts: pa.Array, rows: np.ndarray, span_lists: pa.Array
) -> tuple[list[int], list[int]]:
    """Return the start and end byte offsets of each span within its text."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    byte_offsets, chunk_start = ([], []), 0
    for word_offset, words in iter_word_chunks(texts, rule):
        for offsets, word_indices, bounds in zip(
            byte_offsets, (starts, ends - 1), (words.starts, words.ends)
        ):
            positions = words.firsts[rows] + word_indices - word_offset
            in_chunk = (positions >= 0) & (positions < len(words))
            offsets += (
                chunk_start
                + bounds[positions[in_chunk]]
                - words.origins[rows[in_chunk]]
            ).tolist()
        chunk_start += len(words.raw) - 1
    return byte_offsets
