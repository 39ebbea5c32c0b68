"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

from clicktill.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_groups_duplicates_across_batches_and_tasks(spark, scattered):
    rng = random.Random(1)
    prefix = generate_text(rng, 40)
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "Two WORDS",
        "two words",
        long_text,
        long_text + " x",
        long_text,
    ]
    texts += ["the hot\ttext", "the  hot\r\ntext"] * 100
    texts += [f"{prefix} {rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted(result_df, *RESULT_COLUMNS, "text_sha256") == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_documents_df(spark, [(2, "a"), (2, "a"), (None, "a"), (None, "b")])
    assert collect_sorted(
        find_exact_duplicates(with_conflicting_columns(docs, "bytes", "kept", "place")),
        *RESULT_COLUMNS,
    ) == [
        (2, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]


def test_supports_custom_column_names_and_string_ids(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x")], "name string, body string")
    result_df = find_exact_duplicates(docs, id_col="name", text_col="body")
    assert collect_sorted(result_df, "name", "keep_id") == [("a", "a"), ("b", "a")]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
