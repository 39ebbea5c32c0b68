"""Test that chunking long texts neither drops nor duplicates data at chunk boundaries."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktill.llm.decontamination import find_contamination
from clicktill.llm.language import ngram_vectors
from clicktill.llm.licenses import scan_licenses, standard_templates
from clicktill.llm.repeats import remove_repeated_passages
from clicktill.llm.simhash import simhash
from clicktill.llm.words import (
    SUB_BATCH_BYTES,
    WHITESPACE_RULE,
    split_batch,
    iter_word_chunks,
    word_count,
)
from tests.llm.corpora import create_documents_df, spaced_words
from tests.support import collect_sorted, create_df

TEXTS = st.none() | st.text("abÉ語1 \n", max_size=40)
WORDS_PER_CHUNK = SUB_BATCH_BYTES // 16


@pytest.fixture(scope="module")
def long_words():
    """Return enough distinct words to fill 2.5 chunks, each 16 bytes including its separator."""
    numbers = random.Random(19).sample(range(10**15), WORDS_PER_CHUNK * 5 // 2)
    return [f"{number:015d}" for number in numbers]


def test_long_text_gets_its_own_sub_batch():
    texts = pa.array(["a", None, "b" * 2000, "c"])
    assert split_batch(texts, 1000) == [slice(0, 2), slice(2, 3), slice(3, 4)]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 4), st.integers(1, 12))
def test_each_word_ngram_appears_in_exactly_one_chunk(text, width, chunk_bytes):
    def get_ngrams(offset, words):
        return [
            (offset + i, words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
        ]

    chunks = iter_word_chunks(
        pa.array([text], pa.string()), WHITESPACE_RULE, width, chunk_bytes
    )
    ngrams = [
        ngram
        for offset, words in chunks
        for ngram in get_ngrams(offset, spaced_words(words.raw.decode()))
    ]
    assert ngrams == get_ngrams(0, spaced_words(text))


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 12))
def test_non_overlapping_chunks_reconstruct_text(text, chunk_bytes):
    chunks = iter_word_chunks(
        pa.array([text], pa.string()), WHITESPACE_RULE, 1, chunk_bytes
    )
    assert (
        "".join(words.raw[:-1].decode() for _, words in chunks).rstrip()
        == (text or "").rstrip()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 12))
def test_character_ngrams_are_independent_of_chunk_size(texts, chunk_chars):
    texts = pa.array(texts, pa.string())
    (unchunked, has_letter), (chunked, _) = ngram_vectors(texts), ngram_vectors(
        texts, chunk_chars
    )
    assert all(map(np.array_equal, unchunked, chunked))
    assert has_letter.tolist() == [
        any(map(str.isalpha, t or "")) for t in texts.to_pylist()
    ]


def test_chunking_peak_memory_is_bounded():
    texts = pa.array(["a " * 10 * SUB_BATCH_BYTES])
    tracemalloc.start()
    try:
        assert (
            sum(len(words) for _, words in iter_word_chunks(texts, WHITESPACE_RULE))
            == 10 * SUB_BATCH_BYTES
        )
        assert tracemalloc.get_traced_memory()[1] < 3 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_simhash_and_word_count_across_chunks(spark, long_words):
    shingles = map(" ".join, zip(long_words, long_words[1:], long_words[2:]))
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    expected = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    docs = create_documents_df(spark, [(1, " ".join(long_words))])
    fingerprint, count = docs.select(simhash("text"), word_count("text")).first()
    assert (fingerprint % 2**64, count) == (expected, len(long_words))


def test_finds_contamination_across_chunk_boundaries(spark, long_words):
    boundary, end = WORDS_PER_CHUNK, len(long_words)
    spans = [
        (boundary - 5, boundary + 5),
        (2 * boundary - 20, 2 * boundary + 20),
        (end - 2, end),
    ]
    items = [(n, " ".join(long_words[slice(*span)])) for n, span in enumerate(spans)]
    docs = create_documents_df(spark, [(1, " ".join(long_words))])
    result_df = find_contamination(
        docs, create_df(spark, "item_id bigint, text string", items)
    )
    assert result_df.select("n_words", "hit_spans", "item_ids").first() == (
        end,
        spans,
        ["0", "1", "2"],
    )


def test_finds_repeated_passages_across_chunk_boundaries(spark, long_words):
    boundary = WORDS_PER_CHUNK
    spans = [(boundary - 25, boundary + 25), (2 * boundary - 100, 2 * boundary + 100)]
    texts = [" ".join(long_words[slice(*span)]) for span in (*spans, (0, None))]
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    assert sorted(
        result_df.select("doc_id", "repeated_spans", "removed_spans").collect()
    ) == [
        (0, [(0, 50)], []),
        (1, [(0, 200)], []),
        (2, spans, spans),
    ]


def test_removal_across_chunk_boundaries_preserves_other_bytes(spark, long_words):
    boundary, end = WORDS_PER_CHUNK, len(long_words)
    spans = [
        (0, 50),
        (boundary - 25, boundary + 25),
        (2 * boundary + 7, 2 * boundary + 70),
        (end - 50, end),
    ]
    *passages, text = (
        "\n".join(long_words[slice(*span)]) for span in (*spans, (0, None))
    )
    text = f"\t {text} \r"
    result_df = remove_repeated_passages(
        create_documents_df(spark, enumerate([*passages, text]))
    )
    for passage in passages:
        text = text.replace(passage, "")
    assert collect_sorted(result_df, "doc_id", "text") == list(
        enumerate([*passages, text])
    )


def test_license_match_is_unaffected_by_chunk_boundaries(spark, long_words):
    template = standard_templates()["MIT"][2]
    boundary = WORDS_PER_CHUNK
    texts = [
        "\n\n".join(
            [" ".join(long_words[:offset]), template, " ".join(long_words[offset:])]
        )
        for offset in (boundary - 20, boundary, boundary + 1, len(long_words))
    ]
    files = [(n, None, text) for n, text in enumerate([template, *texts])]
    result_df = scan_licenses(
        create_df(spark, "doc_id bigint, path string, text string", files)
    )
    assert collect_sorted(result_df, "license", "similarity") == [("MIT", 1.0)] * len(
        files
    )
