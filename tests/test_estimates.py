"""Test that approximate reports stay within their documented error bounds."""

from collections import Counter
from itertools import pairwise, product
from math import ceil, floor
from random import Random
from string import ascii_lowercase

import pytest
import regex

from clicktill import Tables
from clicktill.reports.reach import rolling_contacts
from clicktill.reports.topics import frequent_phrases
from clicktill.schemas import MESSAGES
from tests.support import create_df, collect_tuples


def assert_frequent_phrases(rows, bodies):
    exact_counts = Counter(
        " ".join(bigram)
        for body in bodies
        for bigram in pairwise(regex.findall(r"[\p{L}\p{M}]+", (body or "").lower()))
    )
    total = exact_counts.total()
    estimated_counts = {phrase: count for phrase, count, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for phrase, estimate in estimated_counts.items():
        assert exact_counts[phrase] >= 0.001 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.001 * total


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(0)
    rare_words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    bodies = [" ".join(rng.choices(rare_words, k=201)) for _ in range(1000)]
    bodies += ["just enough"] * 402 + ["too few"] * 199
    messages = create_df(
        spark, "direction string, body string", [("in", body) for body in bodies]
    )
    tables = Tables.of(spark, {MESSAGES: messages.repartition(4)})
    assert_frequent_phrases(collect_tuples(frequent_phrases(tables)), bodies)
