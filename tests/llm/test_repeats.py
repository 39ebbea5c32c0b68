"""Test repeated passage removal against a brute-force n-gram index."""

import random
from collections import defaultdict

import pytest

from clicktill.llm.repeats import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def get_covered_positions(spans):
    return {position for span in spans for position in range(span.start, span.end)}


def assert_matches_brute_force(spark, texts, min_words, seed_words):
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(map(spaced_words, texts)):
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append((doc_id, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for first, *duplicates in ngram_index.values():
        for positions_by_doc, occurrences in (
            (repeated, duplicates and [first, *duplicates]),
            (removed, duplicates),
        ):
            for doc_id, start in occurrences:
                positions_by_doc[doc_id].update(range(start, start + min_words))
    assert removed

    docs = create_documents_df(spark, enumerate(texts))
    rows = remove_repeated_passages(
        docs, min_words=min_words, seed_words=seed_words
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for doc_id, text, repeated_spans, removed_spans in rows:
        assert get_covered_positions(repeated_spans) == repeated[doc_id]
        assert get_covered_positions(removed_spans) == removed[doc_id]
        words = enumerate(spaced_words(texts[doc_id]))
        assert spaced_words(text) == [
            word for i, word in words if i not in removed[doc_id]
        ]
        assert removed[doc_id] or text == texts[doc_id]


def test_passage_lengths_around_min_words_threshold(spark):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "ha " * 200, generate_text(rng, 30_000)]
    for length in (20, 49, 50, 51, 120):
        passage = generate_text(rng, length)
        for _ in range(4):
            padding = generate_text(rng, rng.randrange(70)), generate_text(
                rng, rng.randrange(70)
            )
            texts.append(
                f"{padding[0]} {passage.replace(' ', chr(10), 3)} {padding[1]}"
            )
    texts.append(texts[len(EDGE_CASE_TEXTS) + 1][-2000:])
    assert_matches_brute_force(spark, texts, 50, 16)


@pytest.mark.parametrize(("min_words", "seed_words"), [(9, 3), (6, 6)])
@pytest.mark.parametrize("spread", [False, True], ids=["one batch", "many batches"])
def test_frequent_seeds_with_many_extensions(
    spark, request, spread, min_words, seed_words
):
    if spread:
        request.getfixturevalue("scattered")
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randrange(40), 3) for _ in range(60)]
    assert_matches_brute_force(spark, texts + texts[:1] * 30, min_words, seed_words)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "é  a b c\nz"), (2, "b c d")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "repeats", "repeats_key", "removed_spans"
    )
    assert collect_sorted(
        remove_repeated_passages(docs, min_words=3, seed_words=2),
        "doc_id",
        "text",
        "repeats",
    ) == [
        (1, "a b c d", "clutter"),
        (1, "a b c d", "clutter"),
        (2, "", "clutter"),
        (None, "é  \nz", "clutter"),
    ]


def test_empty_input_and_text_below_min_words(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, [(1, "short")]))
    ) == [(1, "short", [], [])]
