"""A container that passes the six business tables to reports as a single argument."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clicktill.schemas import (
    CUSTOMERS,
    MESSAGES,
    ORDERS,
    REFERRALS,
    SPEND,
    THREADS,
    Table,
)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), columns)


class Tables:
    """The business tables, each loaded lazily on first access.

    Get an instance from :meth:`clicktill.Store.tables`, or wrap existing DataFrames with :meth:`of`.
    """

    def __init__(self, loader: Callable[[Table], DataFrame]) -> None:
        self._open = loader

    @classmethod
    def of(cls, spark: SparkSession, dataframes: Mapping[Table, DataFrame]) -> Tables:
        """Wrap existing DataFrames. Missing tables are empty, and missing columns are null."""

        def load_table(table: Table) -> DataFrame:
            if table in dataframes:
                return conform_to_schema(dataframes[table], table.stored_columns)
            return create_empty_df(spark, table.stored_columns)

        return cls(load_table)

    @cached_property
    def customers(self) -> DataFrame:
        return self._load(CUSTOMERS)

    @cached_property
    def threads(self) -> DataFrame:
        return self._load(THREADS)

    @cached_property
    def messages(self) -> DataFrame:
        return self._load(MESSAGES)

    @cached_property
    def referrals(self) -> DataFrame:
        """Referrals, including ``first_arrival`` as a tiebreaker for clicks with equal timestamps."""
        return self._open(REFERRALS)

    @cached_property
    def orders(self) -> DataFrame:
        return self._load(ORDERS)

    @cached_property
    def spend(self) -> DataFrame:
        return self._load(SPEND)

    def _load(self, table: Table) -> DataFrame:
        return self._open(table).drop(*table.lineage)
