"""Column expressions for text matching, normalization and tokenization."""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}]+"

# Unicode blocks containing accented Latin letters, including Vietnamese.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. Never returns null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as an exact substring."""
    return reduce(
        operator.or_, (text.contains(phrase) for phrase in phrases), F.lit(False)
    )


def strip_accents(text: Column | str) -> Column:
    """Lowercase the text and remove diacritics, which many customers omit when typing."""
    letters = (chr(code) for block in _LATIN_BLOCKS for code in block)
    accent_map = {
        c: unicodedata.normalize("NFD", c)[0] for c in letters if c.islower()
    } | {"đ": "d"}
    without_marks = F.regexp_replace(F.lower(text), r"\p{M}+", "")
    return F.translate(without_marks, "".join(accent_map), "".join(accent_map.values()))


def tokenize_words(text: Column | str) -> Column:
    """Split text into tokens of consecutive letters and combining marks."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def word_bigrams(tokens: str) -> Column:
    """Build space-separated bigrams from an array column of tokens."""
    bigrams = F.transform(
        tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
    )
    return F.array_compact(bigrams)
