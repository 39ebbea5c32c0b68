"""Test the predefined corpus queries on edge cases and against DuckDB where equivalent SQL exists."""

import pyarrow.parquet as pq
import pytest

from clicktill.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import create_arrow_table, assert_same_rows, collect_sorted, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact copies", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, samples, query, sql):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 100_000,
        "é\n" * 100_000,
        "x" * 500_000,
        " " * 500_000,
    ]
    rows = [
        (2**62 - n, text, text and "en", None, "clutter")
        for n, text in enumerate(texts * 2)
    ]
    schema = "doc_id bigint, text string, lang string, source string, size string"
    pq.write_table(create_arrow_table(schema, rows), data_dir / "documents.parquet")
    benchmark_items = create_arrow_table(
        "item_id bigint, text string", [(1, "word " * 12), (None, None)]
    )
    pq.write_table(benchmark_items, data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.source_mix,
        queries.repeated_passages,
        queries.exact_copies,
        queries.shard_manifest,
        queries.document_tokens,
    ],
)
def test_returns_one_row_per_document_for_edge_case_texts(spark, extreme_dir, query):
    actual = query(spark, extreme_dir).toArrow().select(["doc_id"])
    assert collect_sorted(actual) == collect_sorted(
        run_sql(extreme_dir, "SELECT doc_id FROM documents")
    )
