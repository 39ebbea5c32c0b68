"""Test joining a plan's document keys back to the source documents."""

import pytest
from pyspark.sql import functions as F

from clicktill.llm.documents import DOC_KEY, doc_key, join_documents
from clicktill.sources.scratch import materialize_scratch_table
from tests.support import collect_sorted, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    (1, "x", "b"),
    (1, "x", "a"),
    (1, "y", "c"),
    (None, None, "e"),
    (None, None, "d"),
]


def get_doc_keys(docs):
    return materialize_scratch_table(
        docs.select(doc_key("doc_id", "text").alias(DOC_KEY)).distinct()
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[::-1]])
def test_deduplication_is_independent_of_row_order(spark, rows):
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    result_df = join_documents(get_doc_keys(docs), docs)
    assert result_df.columns == docs.columns
    assert collect_sorted(result_df.drop("tags")) == [
        (1, "x", "a"),
        (1, "y", "c"),
        (None, None, "d"),
    ]


def test_join_shuffles_each_side_once(spark, scattered, capsys):
    docs = materialize_scratch_table(create_df(spark, DOCUMENTS_SCHEMA, ROWS))
    join_documents(get_doc_keys(docs), docs).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
