"""Prevent erased personal data from being restored when old feed items are replayed.

``erasures`` has one row per ``psid`` with its ``erased_at`` timestamp. Data received after that
time is kept, because the person has chosen to make contact again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.operators.skew import lookup_join


def apply_erasures(
    items: DataFrame, erasures: DataFrame, is_order: Column
) -> DataFrame:
    """Drop parsed items covered by an erasure, but keep orders with psid and phone set to null."""
    joined = lookup_join(items, erasures, "psid", "left")
    is_retained = F.coalesce(F.col("received_at") > F.col("erased_at"), F.lit(True))
    masked_columns = {
        name: F.when(is_retained, F.col(name))
        for name in {"psid", "phone"} & {*items.columns}
    }
    return (
        joined.where(is_retained | is_order)
        .withColumns(masked_columns)
        .select(*items.columns)
    )


def extract_quoted_strings(text_col: str) -> Column:
    """Return the distinct substrings between consecutive double quotes."""
    parts = F.split(text_col, '"')
    return F.array_distinct(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))))


def with_erased_at(
    df: DataFrame, key_col: str, text_col: str, erasures: DataFrame
) -> DataFrame:
    """Add the latest ``erased_at`` of any double-quoted psid in ``text_col``, or null if none.

    Rejected items may be unparseable, so every quoted substring is treated as a candidate psid.
    """
    candidate_psids = df.select(
        key_col, F.explode(extract_quoted_strings(text_col)).alias("psid")
    )
    matches = lookup_join(candidate_psids, erasures, "psid").groupBy(key_col)
    return df.join(matches.agg(F.max("erased_at").alias("erased_at")), key_col, "left")
