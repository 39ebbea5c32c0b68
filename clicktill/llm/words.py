"""Word tokenization for Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktill.llm.arrays import lengths_to_offsets, chunk_by_size

_SPACE = ord(" ")

# A tokenization rule is a bytes.translate table that maps every separator to a space.
WHITESPACE_RULE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_RULE = WHITESPACE_RULE.lower()
ALPHANUMERIC_RULE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

# Intermediate arrays are tens of times larger than the text, and fastest when they fit in CPU cache.
SUB_BATCH_BYTES = 2**20
_BYTES_PER_ROW = 256


def split_batch(texts: pa.Array, sub_batch_bytes: int = SUB_BATCH_BYTES) -> list[slice]:
    """Split a batch into row slices of about ``sub_batch_bytes``. A longer text gets its own slice."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    return chunk_by_size(sizes, sub_batch_bytes)


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to sub-batches of the text and any other columns."""

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        slices = split_batch(columns[0], sub_batch_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply_in_sub_batches, return_type)


class Words:
    """A tokenized batch of texts, with words indexed from 0 across the batch. Nulls have no words.

    ``raw`` holds the concatenated bytes of the texts, each followed by a space, and ``origins``
    holds each text's byte offset. Word i is ``raw[starts[i]:ends[i]]``. Text t has ``counts[t]``
    words, starting at index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, rule: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self.raw = b" ".join([*encoded.to_numpy(zero_copy_only=False), b""])
        self.origins = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self._bytes = np.frombuffer(self.raw.translate(rule), np.uint8)
        boundaries = np.flatnonzero(np.diff(self._bytes != _SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def packed(self) -> tuple[bytes, np.ndarray]:
        """Return the words normalised by the rule, each followed by one space, and their offsets."""
        mask = self._bytes != _SPACE
        mask[self.ends] = True
        return self._bytes[mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        data, offsets = self.packed()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary


def iter_word_chunks(
    texts: pa.Array,
    rule: bytes,
    ngram_size: int = 1,
    chunk_bytes: int = SUB_BATCH_BYTES,
) -> Iterator[tuple[int, Words]]:
    """Yield (word offset within the text, words) for a sub-batch from :func:`split_batch`.

    A single long text is processed in chunks of about ``chunk_bytes`` to bound intermediate array
    sizes. Chunks overlap so that every n-gram of ``ngram_size`` words falls in exactly one. They
    split at word ends, so for unigrams they concatenate to the text's bytes through its last word.
    """
    if len(texts) > 1:
        yield 0, Words(texts, rule)
        return
    data = texts.cast(pa.large_binary())[0].as_py() or b" "
    separators = re.escape(bytes(byte for byte in range(256) if rule[byte] == _SPACE))
    word_pattern = re.compile(b"[^%s]+" % separators)
    word_offset, start, overlap = 0, 0, []
    while start < len(data):
        last_word = word_pattern.search(data, start + chunk_bytes)
        end = last_word.end() if last_word else len(data)
        words = Words(pa.array([b" ".join([*overlap, data[start:end]])]), rule)
        num_ngrams = max(len(words) - ngram_size + 1, 0)
        if num_ngrams:
            yield word_offset, words
        overlap = [
            words.raw[a:b]
            for a, b in zip(words.starts[num_ngrams:], words.ends[num_ngrams:])
        ]
        word_offset, start = word_offset + num_ngrams, end
    if not word_offset:
        yield 0, words


def word_count(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sum(words.counts for _, words in iter_word_chunks(texts, WHITESPACE_RULE))
        )

    return make_text_udf(count_batch, "bigint")(text)
