"""Detect and remove benchmark contamination using an FM-index over each corpus shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clicktill.llm.arrays import (
    lists_by_row,
    run_start_mask,
    expand_ranges,
    make_struct_array,
)
from clicktill.llm.documents import doc_key, unique_column_name, with_derived_columns
from clicktill.llm.fm_index import FmIndex
from clicktill.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from clicktill.llm.words import (
    ALPHANUMERIC_RULE,
    Words,
    iter_word_chunks,
    make_text_udf,
)
from clicktill.operators.frames import union_by_name, with_computed
from clicktill.sources.scratch import materialize_scratch_table

_MATCH_SCHEMA = f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, items: array<string>>"
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, the merged ``hit_spans`` matching benchmark windows, and their ``item_ids``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. A word is a sequence of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. Each task indexes
    ``shard_bytes`` of whole documents at a time and holds at most ``block_bytes`` of the benchmark,
    plus one item. The first block needs no shuffle. Each additional block requires a separate pass
    whose matches are joined back to the documents.

    Null and empty texts have no words in either input. Very long texts are indexed as overlapping
    shards so that no window is missed. Item IDs are returned as sorted, distinct strings; an item
    with a null ID contributes spans but is not listed. Duplicate rows get identical results. An
    empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    search_udfs = (
        make_text_udf(
            partial(_search_texts, _BenchmarkWindows(block, window_words)),
            _MATCH_SCHEMA,
            shard_bytes,
        )
        for block in _blocks(benchmark_df, block_bytes)
    )
    findings = F.array(next(search_udfs)(text_col))
    key_col = unique_column_name(docs_df, "searched_key")
    extra_col = unique_column_name(docs_df, "more_findings")
    if match_dfs := [
        _find_matches(docs_df, search_udf, id_col, text_col)
        for search_udf in search_udfs
    ]:
        extra_matches_df = (
            union_by_name(*match_dfs)
            .groupBy("key")
            .agg(F.collect_set("found"))
            .toDF(key_col, extra_col)
        )
        docs_df = docs_df.join(
            extra_matches_df, doc_key(id_col, text_col) == F.col(key_col), "left"
        )
        findings = F.concat(findings, F.coalesce(extra_col, F.array()))
    return with_derived_columns(docs_df, findings, _merge_matches).drop(
        key_col, extra_col
    )


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text_col: str = "text",
    **options: int | str,
) -> DataFrame:
    """Run :func:`find_contamination` and remove matched spans from the text, preserving nulls."""
    annotated_df = find_contamination(
        docs_df, benchmark_df, text_col=text_col, **options
    )
    clean_text = remove_spans(F.col(text_col), F.col("hit_spans"), ALPHANUMERIC_RULE)
    return annotated_df.withColumn(text_col, clean_text)


class _BenchmarkWindows:
    """Word n-gram windows for one block of benchmark items.

    Window ``w`` is ``codes[starts[w]:][:lengths[w]]`` and belongs to item ``items[w]``.
    """

    def __init__(self, block: Sequence[Row], window_words: int) -> None:
        words = Words(
            pa.array([item.text for item in block], pa.string()), ALPHANUMERIC_RULE
        )
        window_sizes = np.minimum(words.counts, window_words)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        self.item_ids = pa.array([item.item_id for item in block], pa.string())
        self.codes, self.vocabulary = words.encoded()
        self.items, self.starts = expand_ranges(words.firsts[:-1], window_counts)
        self.lengths = window_sizes[self.items]


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Stream benchmark items to the driver in blocks. Yields at least one block, even if empty."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").where(
        "text IS NOT NULL"
    )
    block, size = [], 0
    for item in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(f"{item.item_id}{item.text}".encode())
    yield block


def _find_matches(
    docs_df: DataFrame, search_udf: Callable[..., Column], id_col: str, text_col: str
) -> DataFrame:
    texts_df = docs_df.select(
        doc_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    results_df = with_computed(texts_df, found=search_udf("text"))
    return materialize_scratch_table(
        results_df.where(F.size("found.spans") > 0).select("key", "found")
    )


def _merge_matches(findings: Column) -> dict[str, Column]:
    return {
        "n_words": findings[0]["n_words"],
        "hit_spans": merge_spans(F.flatten(findings["spans"])),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(findings["items"])))
        ),
    }


def _search_texts(windows: _BenchmarkWindows, texts: pa.Array) -> pa.Array:
    spans, matched_items = [], []
    for word_offset, words in iter_word_chunks(
        texts, ALPHANUMERIC_RULE, windows.lengths.max(initial=1)
    ):
        (rows, starts, ends), items = _search_shard(windows, words)
        spans.append([rows, word_offset + starts, word_offset + ends])
        matched_items.append(items)
    (rows, starts, ends), (item_rows, items) = np.hstack(spans).astype(
        np.int32
    ), np.hstack(matched_items)
    return make_struct_array(
        n_words=word_offset + words.counts,
        spans=lists_by_row(rows, make_struct_array(start=starts, end=ends), len(texts)),
        items=lists_by_row(item_rows, windows.item_ids.take(items), len(texts)),
    )


def _search_shard(
    windows: _BenchmarkWindows, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Index a shard's documents as one word sequence and search it for every benchmark window.

    Returns the merged spans as (rows, starts, ends) and the matched items as (rows, items).
    """
    codes, dictionary = words.encoded()
    index = FmIndex(np.insert(codes + _FIRST_WORD, words.firsts[1:], _SEPARATOR))
    shard_codes = pc.add(
        pc.index_in(windows.vocabulary, dictionary), _FIRST_WORD
    ).fill_null(0)
    low, high = index.search(
        shard_codes.to_numpy()[windows.codes], windows.starts, windows.lengths
    )

    # Deduplicate identical windows so each distinct phrase is located only once.
    matched = np.flatnonzero(low < high)
    matched = matched[np.lexsort((windows.lengths[matched], low[matched]))]
    group_starts = np.flatnonzero(
        run_start_mask(low[matched]) | run_start_mask(windows.lengths[matched])
    )
    distinct = matched[group_starts]
    phrases, suffix_ranks = expand_ranges(low[distinct], (high - low)[distinct])
    starts = index.locate(suffix_ranks)
    doc_offsets = words.firsts + np.arange(len(words.firsts))
    rows = np.searchsorted(doc_offsets, starts, "right") - 1

    hit_rows, hit_phrases = np.unique([rows, phrases], axis=1)
    group_sizes = np.diff(group_starts, append=len(matched))
    hits, members = expand_ranges(group_starts[hit_phrases], group_sizes[hit_phrases])
    matched_items = np.unique([hit_rows[hits], windows.items[matched[members]]], axis=1)
    return (
        _spans_by_row(starts, starts + windows.lengths[distinct][phrases], doc_offsets),
        matched_items,
    )


def _spans_by_row(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent spans and convert them to document-relative word offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    return np.array([rows, starts - doc_offsets[rows], ends - doc_offsets[rows]])
