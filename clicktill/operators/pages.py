"""Shared helpers for paginated extracts, which have one ``data`` array per response page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.operators.quarantine import corrupt_record_text


def explode_page_items(pages: DataFrame, position_col: str, item_col: str) -> DataFrame:
    """Explode ``data`` into one row per element, keeping the page-level columns.

    A corrupt record also produces one row, with its raw text in ``broken_page``.
    """
    corrupt_record = corrupt_record_text(pages)
    items = pages.select(
        *(name for name in pages.columns if name != "data"),
        corrupt_record.alias("broken_page"),
        F.posexplode_outer(F.when(corrupt_record.isNull(), F.col("data"))).alias(
            position_col, item_col
        ),
    )
    return items.where(
        F.col(position_col).isNotNull() | F.col("broken_page").isNotNull()
    )
