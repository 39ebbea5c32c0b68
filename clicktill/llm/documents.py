"""Document keys and helpers for attaching results without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.operators.frames import with_computed

DOC_KEY = "doc_key"


def doc_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document key that sorts by ``id``, with null IDs last.

    Rows with the same ID and text are treated as duplicates of one document.
    """
    return F.struct(
        F.col(id_col).isNull().alias("anonymous"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    temp_col = unique_column_name(df, "computed")
    return (
        with_computed(df, **{temp_col: expr})
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_documents(
    plan_df: DataFrame,
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Join a plan to its documents, returning one row per plan row with document columns first.

    If duplicates of a document differ in other columns, the row whose JSON sorts first is used.
    """
    join_key = unique_column_name(docs_df, "planned_key")
    keyed_plan_df = plan_df.drop(id_col).withColumnRenamed(DOC_KEY, join_key)
    # Cast to the plan's exact key type so the join can reuse the deduplication shuffle.
    key_expr = doc_key(id_col, text_col).cast(plan_df.schema[DOC_KEY].dataType)
    keyed_docs_df = docs_df.select(key_expr.alias(join_key), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields(text_col))).alias(
        "row"
    )
    deduped_df = (
        keyed_docs_df.groupBy(join_key).agg(first_row).select(join_key, "row.*")
    )
    return (
        deduped_df.drop(*keyed_plan_df.drop(join_key).columns)
        .join(keyed_plan_df, join_key)
        .drop(join_key)
    )
