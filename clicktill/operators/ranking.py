"""Select the first or last row per key.

These use aggregates rather than window functions: with map-side partial aggregation, even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key with ``columns`` (default: all) from its row with the lowest ``order_by``."""
    return _select_per_key(F.min_by, df, keys, order_by, columns)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key with ``columns`` (default: all) from its row with the highest ``order_by``."""
    return _select_per_key(F.max_by, df, keys, order_by, columns)


def _select_per_key(
    agg_func: Callable[[Column, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[str] | None,
) -> DataFrame:
    columns = columns or [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*columns), order_by).alias("winner")
    )
    return selected.select(*keys, "winner.*")
