"""Test the FM-index and contamination search against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktill.llm.decontamination import find_contamination, remove_contamination
from clicktill.llm.fm_index import FmIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    normalized = "".join(
        c if c.isalnum() or not c.isascii() else " " for c in lower(text)
    )
    return [word for word in normalized.split(" ") if word]


def brute_force_search(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(len(item), 10)
        windows = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array([4, *symbols]))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i
        for i in range(len(symbols) + 1)
        if [4, *symbols][i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "block_bytes", [2**20, 300], ids=["one block", "several blocks"]
)
def test_matches_brute_force_search(spark, block_bytes):
    rng = random.Random(5)
    passages = [
        generate_text(rng, n_words, 30) for n_words in (2, 9, 10, 11, 25, 40, 40)
    ]
    items = list(enumerate([*passages, *EDGE_CASE_TEXTS], 5))
    items += [(5, passages[0]), (3, passages[4]), (None, "w7")]
    texts = [
        *EDGE_CASE_TEXTS,
        passages[2][:15],
        passages[2][15:],
        generate_text(rng, 50_000, 30),
    ]
    for _ in range(80):
        words = rng.choice(passages).split()[rng.randrange(3) :][: rng.randrange(8, 30)]
        excerpt = rng.choice([" ", ",\n", "_"]).join(words).upper()
        prefix = generate_text(rng, rng.randrange(9), 30)
        texts.append(" ".join([prefix, excerpt] * rng.randint(1, 2)))
    results = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, ITEMS_SCHEMA, items),
        shard_bytes=4000,
        block_bytes=block_bytes,
    ).collect()
    assert sorted(row.doc_id for row in results) == list(range(len(texts)))
    for row in results:
        hit_positions = {
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_search(
            row.text, items
        )
        assert all(a.end < b.start for a, b in zip(row.hit_spans, row.hit_spans[1:]))


def test_removal_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "Né. The secret, ANSWER! Fin")] * 2 + [(None, "ok"), (2, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "more_findings", "searched_key"
    )
    cleaned_df = remove_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "the secret answer")])
    )
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_words", "more_findings") == [
        (1, "Né. ! Fin", 5, "clutter"),
        (1, "Né. ! Fin", 5, "clutter"),
        (2, None, 0, "clutter"),
        (None, "ok", 1, "clutter"),
    ]


def test_handles_empty_inputs_and_shards_without_words(spark):
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    unmatched_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), items_df.limit(0)
    )
    assert collect_sorted(unmatched_df, "n_words", "hit_spans", "item_ids") == [
        (2, [], [])
    ]
    assert collect_sorted(
        find_contamination(create_documents_df(spark, [(1, None)]), items_df), "n_words"
    ) == [(0,)]
    assert find_contamination(create_documents_df(spark, []), items_df).collect() == []
