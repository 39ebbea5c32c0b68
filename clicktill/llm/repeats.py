"""Deduplicate passages using a sparse suffix array over the whole corpus.

Every window of ``min_words`` words is anchored at its *minimiser*: the start of the n-gram of
``seed_words`` words with the lowest hash (Grabowski and Raniszewski, 2015). Identical windows share
an anchor, so sorting only the anchored suffixes, about one in eighteen, finds every duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktill.llm.arrays import run_start_mask, expand_ranges
from clicktill.llm.documents import DOC_KEY, doc_key, unique_column_name
from clicktill.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from clicktill.llm.words import WHITESPACE_RULE, Words, split_batch, iter_word_chunks

Batches = Iterator[pa.RecordBatch]

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_ROWS = 10_000


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    seed_words: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping the first by id, then position.

    Words are split on ASCII whitespace and compared exactly; hashes only select candidates.
    A smaller ``seed_words`` keeps fewer suffixes but extends more false positives. It does not
    affect the result.

    Returns the input rows with deduplicated text, ``repeated_spans`` (all occurrences, including
    the first) and ``removed_spans``, both as word offsets into the original text. Repeats within a
    single text are detected regardless of its length. Null, empty and short texts are unchanged.
    Null ids sort last. Duplicate rows count as one document and get identical results, and empty
    input produces empty output.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be from 1 to min_words")
    key_col = unique_column_name(docs, "repeats_key")
    spans_col = unique_column_name(docs, "repeats")
    keyed = docs.select(doc_key(id_col, text_col).alias(key_col), "*")
    texts = keyed.select(F.col(key_col).alias(DOC_KEY), F.col(text_col).alias("text"))
    spans = _repeated_spans(texts, min_words, seed_words).toDF(key_col, spans_col)
    repeated, removed = (
        F.coalesce(F.col(spans_col)[name], F.array().cast(SPANS_SCHEMA))
        for name in ("repeated", "removed")
    )
    output_cols = {
        # Take the id from the key so that both joins need the same columns and share one shuffle.
        id_col: F.col(key_col)["id"],
        text_col: remove_spans(F.col(text_col), removed, WHITESPACE_RULE),
        "repeated_spans": repeated,
        "removed_spans": removed,
    }
    return (
        keyed.join(spans, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, spans_col)
    )


def _repeated_spans(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    key_field = f"{DOC_KEY} {texts.schema[DOC_KEY].dataType.simpleString()}"
    suffix_schema = f"{key_field}, seed bigint, anchor int, before int, after int"
    suffixes = texts.mapInArrow(
        partial(_anchored_suffixes, min_words, seed_words), suffix_schema
    )

    # Shuffle suffixes without their text, and join it back only for those that match a neighbour.
    candidates = (
        _sort_suffixes(suffixes)
        .mapInArrow(_drop_unique_seeds, suffix_schema)
        .groupBy(DOC_KEY)
        .agg(
            F.collect_set(F.struct("seed", "anchor", "before", "after")).alias(
                "suffixes"
            )
        )
    )
    candidate_docs = candidates.join(texts, DOC_KEY).dropDuplicates([DOC_KEY])
    contexts = candidate_docs.mapInArrow(
        partial(_with_contexts, min_words), f"{suffix_schema}, context binary"
    )
    matches = _sort_suffixes(contexts).mapInArrow(
        partial(_extend_matches, min_words),
        f"{key_field}, start int, end int, is_repeated boolean, is_later boolean, passage binary",
    )

    # A frequent seed spans many sorted batches. Each emits one copy of a passage to compare here.
    passage = F.col("passage")
    is_resolved = F.col("passage").isNull()
    salt = F.when(is_resolved, F.xxhash64(DOC_KEY, "start"))
    passage_window = Window.partitionBy(passage, salt).orderBy(DOC_KEY, "start")
    has_prev, has_next = (
        fn(passage).over(passage_window).isNotNull() for fn in (F.lag, F.lead)
    )
    flags = {
        "is_later": F.col("is_later") | has_prev,
        "is_repeated": F.col("is_repeated") | has_prev | has_next,
    }
    span = F.struct("start", "end")
    spans = F.struct(
        merge_spans(F.collect_list(span)).alias("repeated"),
        merge_spans(F.collect_list(F.when(F.col("is_later"), span))).alias("removed"),
    )
    return matches.withColumns(flags).where("is_repeated").groupBy(DOC_KEY).agg(spans)


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Sort by seed, then corpus position. A hot seed is spread over many range partitions."""
    sort_cols = "seed", DOC_KEY, "anchor"
    return suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _iter_batch_chunks(
    min_words: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, int, Words]]:
    """Yield batch slices with their :func:`iter_word_chunks`. Each window lies within one chunk."""
    for batch in batches:
        for row_slice in split_batch(batch["text"]):
            for word_offset, words in iter_word_chunks(
                batch["text"][row_slice], WHITESPACE_RULE, min_words
            ):
                yield batch[row_slice], word_offset, words


def _anchored_suffixes(min_words: int, seed_words: int, batches: Batches) -> Batches:
    """Yield each anchor with the number of words its windows cover ``before`` and ``after`` it."""
    for batch, word_offset, words in _iter_batch_chunks(min_words, batches):
        window_counts = np.maximum(words.counts - min_words + 1, 0)
        rows, windows = expand_ranges(words.firsts[:-1], window_counts)
        if not len(windows):
            continue
        seeds = _seed_hashes(words, seed_words)
        anchors = _minimisers(seeds, min_words - seed_words + 1)[windows]
        first = np.flatnonzero(run_start_mask(anchors))
        last = np.append(first[1:], len(windows)) - 1
        anchors, rows = anchors[first], rows[first]
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY].take(rows),
                "seed": seeds[anchors].view(np.int64),
                "anchor": (word_offset + anchors - words.firsts[rows]).astype(np.int32),
                "before": (anchors - windows[first]).astype(np.int32),
                "after": (windows[last] + min_words - anchors).astype(np.int32),
            }
        )


def _seed_hashes(words: Words, seed_words: int) -> np.ndarray:
    codes, dictionary = words.encoded()
    digests = map(xxhash.xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(digests, np.uint64)[codes]
    seeds = np.zeros(len(words) - seed_words + 1, np.uint64)
    for offset in range(seed_words):
        seeds += hashes[offset : offset + len(seeds)]
        seeds *= _ODD_MULTIPLIER
    return seeds


def _minimisers(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` seeds, comparing the upper 32 bits."""
    minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _drop_unique_seeds(batches: Batches) -> Batches:
    """Drop sorted suffixes whose seed matches neither neighbour, keeping rows at batch edges."""
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        may_match = np.concatenate([[True], seeds[1:] == seeds[:-1], [True]])
        yield batch.filter(pa.array(may_match[:-1] | may_match[1:]))


def _with_contexts(min_words: int, batches: Batches) -> Batches:
    """Explode to one row per suffix, adding the words its windows cover as ``context``."""
    for batch, word_offset, words in _iter_batch_chunks(min_words, batches):
        suffix_lists, (data, offsets) = batch["suffixes"], words.packed()
        rows = np.repeat(np.arange(len(suffix_lists)), suffix_lists.value_lengths())
        suffixes = pa.RecordBatch.from_struct_array(suffix_lists.flatten())
        anchors = words.firsts[rows] + suffixes["anchor"].to_numpy() - word_offset
        starts = anchors - suffixes["before"].to_numpy()
        ends = anchors + suffixes["after"].to_numpy()
        in_bounds = np.flatnonzero((starts >= 0) & (ends <= len(words)))
        for batch_start in range(0, len(in_bounds), _BATCH_ROWS):
            indices = in_bounds[batch_start : batch_start + _BATCH_ROWS]
            contexts = _slice_bytes(
                data, offsets[starts[indices]], offsets[ends[indices]]
            )
            keyed = suffixes.take(indices).add_column(
                0, DOC_KEY, batch[DOC_KEY].take(rows[indices])
            )
            yield keyed.append_column("context", contexts)


def _extend_matches(min_words: int, batches: Batches) -> Batches:
    """Extend seeds left and right, and yield the windows that match between suffixes.

    The first and last seeds of a batch may continue in other batches. For those seeds, the first
    occurrence of each window is emitted separately with its ``passage``, to be resolved downstream.
    """
    for batch in batches:
        words = Words(batch["context"], WHITESPACE_RULE)
        seeds, anchors, before = (
            batch[n].to_numpy() for n in ("seed", "anchor", "before")
        )
        rows, windows, is_repeated, is_later = _compare_windows(
            words, before, min_words
        )
        is_unresolved = ((seeds == seeds[0]) | (seeds == seeds[-1]))[rows] & ~is_later

        is_span_start = (
            is_unresolved
            | run_start_mask(rows)
            | run_start_mask(is_repeated)
            | run_start_mask(is_later)
        )
        first = np.flatnonzero(is_span_start)
        last = np.flatnonzero(np.roll(is_span_start, -1))
        should_emit = (is_repeated | is_unresolved)[first]
        first = first[should_emit]
        last = last[should_emit]
        context_starts = (anchors - before)[rows[first]]
        data, offsets = words.packed()
        positions = words.firsts[rows[first]] + windows[first]
        needs_passage = is_unresolved[first]
        passages = _slice_bytes(
            data,
            offsets[positions[needs_passage]],
            offsets[positions[needs_passage] + min_words],
        )
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY].take(rows[first]),
                "start": (context_starts + windows[first]).astype(np.int32),
                "end": (context_starts + windows[last] + min_words).astype(np.int32),
                "is_repeated": is_repeated[first],
                "is_later": is_later[first],
                "passage": passages.take(
                    pa.array(np.cumsum(needs_passage) - 1, mask=~needs_passage)
                ),
            }
        )


def _compare_windows(
    words: Words, before: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each context window's row, start, and whether it has any duplicate or an earlier one.

    Two windows that start at the same offset before their anchors are equal if their suffixes match
    for that many words to the left and for the remaining words to the right.
    """
    codes = words.encoded()[0]
    anchors = words.firsts[:-1] + before
    left = _label_common_prefixes(codes, anchors - 1, -1, before)
    right = _label_common_prefixes(codes, anchors, 1, words.counts - before)
    rows, windows = expand_ranges(np.zeros_like(anchors), words.counts - min_words + 1)
    n_left = before[rows] - windows
    n_rows = len(anchors)
    window_keys = (n_left * n_rows + left[n_left, rows]) * n_rows + right[
        min_words - n_left, rows
    ]
    _, first_indices, inverse, counts = np.unique(
        window_keys, return_index=True, return_inverse=True, return_counts=True
    )
    return (
        rows,
        windows,
        counts[inverse] > 1,
        first_indices[inverse] != np.arange(len(rows)),
    )


def _label_common_prefixes(
    codes: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray
) -> np.ndarray:
    """Return labels indexed by [depth, row], equal for rows that share a prefix of that length.

    Prefixes are read from ``starts`` in the direction of ``step``. Sorting makes rows with a common
    prefix adjacent, so only neighbours need to be compared.
    """
    depths = np.arange(lengths.max() + 1)
    prefixes = codes.take(starts[:, None] + step * depths, mode="clip")
    prefixes[depths >= lengths[:, None]] = -1
    order = np.argsort(prefixes.view(f"S{prefixes.itemsize * len(depths)}").ravel())
    matches_prev = prefixes[order[1:]] == prefixes[order[:-1]]
    lcp_lengths = np.append(
        0, np.logical_and.accumulate(matches_prev, axis=1).sum(axis=1)
    )
    return np.cumsum(lcp_lengths < depths[:, None], axis=1, dtype=np.int32)[
        :, np.argsort(order)
    ]


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )
