"""Validate a store against integrity constraints that a database would enforce but files do not."""

from __future__ import annotations

from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import sum_columns
from clicktill.operators.frames import union_by_name
from clicktill.operators.skew import lookup_join
from clicktill.schemas import (
    BUSINESS_TABLES,
    CUSTOMERS,
    MESSAGES,
    ORDERS,
    REFERRALS,
    SPEND,
    THREADS,
    Table,
)
from clicktill.session import run_concurrently
from clicktill.sources.store import SnapshotReader, Store

_ALLOWED_VALUES = {"platform": ("facebook", "instagram"), "direction": ("in", "out")}
_LABEL_COLUMNS = ("table_name", "column_name", "rule")


class IntegrityCheck(NamedTuple):
    """A constraint on a column, or on a comma-separated list of key columns.

    For ``reference`` (foreign key) checks, ``target`` is the referenced table.
    """

    table: Table
    column: str
    rule: Literal["key", "required", "allowed", "reference"]
    target: Table | None = None

    def labels(self) -> list[Column]:
        values = self.table.name, self.column, self.rule
        return [F.lit(value).alias(name) for name, value in zip(_LABEL_COLUMNS, values)]


CHECKS = (
    *(IntegrityCheck(table, ",".join(table.key), "key") for table in BUSINESS_TABLES),
    *(
        IntegrityCheck(t, name, "required")
        for t in (CUSTOMERS, THREADS)
        for name in ("platform", "page_id")
    ),
    *(IntegrityCheck(table, "platform", "allowed") for table in (CUSTOMERS, THREADS)),
    IntegrityCheck(MESSAGES, "direction", "allowed"),
    *(
        IntegrityCheck(t, "psid", "reference", CUSTOMERS)
        for t in (THREADS, MESSAGES, REFERRALS, ORDERS)
    ),
    IntegrityCheck(ORDERS, "phone", "reference", CUSTOMERS),
    *(
        IntegrityCheck(table, "conversation_id", "reference", THREADS)
        for table in (MESSAGES, REFERRALS)
    ),
    IntegrityCheck(REFERRALS, "ad_id", "reference", SPEND),
)


def audit_store(spark: SparkSession, store_dir: str, findings_dir: str) -> DataFrame:
    """Write all constraint violations to a new directory, ``findings_dir``. No table is modified.

    Returns the ``checked`` and ``failed`` row counts for each check in :data:`CHECKS`.
    """
    reader = Store(spark, store_dir).reader()
    violations = union_by_name(
        *run_concurrently(
            spark, [partial(_find_violations, reader, check) for check in CHECKS]
        )
    )
    violations.write.parquet(findings_dir)
    failed_rows = (
        spark.read.schema(violations.schema)
        .parquet(findings_dir)
        .withColumn("failed", F.lit(1))
    )
    checked_counts = (_count_checked_rows(reader, table) for table in BUSINESS_TABLES)
    return (
        union_by_name(*checked_counts, failed_rows)
        .groupBy(*_LABEL_COLUMNS)
        .agg(*sum_columns("checked", "failed"))
    )


def _count_checked_rows(reader: SnapshotReader, table: Table) -> DataFrame:
    def build_count_struct(check: IntegrityCheck) -> Column:
        row_count = F.count("*" if check.rule in ("key", "required") else check.column)
        return F.struct(*check.labels(), row_count.alias("checked"))

    counts = F.array(
        *(build_count_struct(check) for check in CHECKS if check.table is table)
    )
    return reader.read(table).agg(counts.alias("counts")).select(F.inline("counts"))


def _find_violations(reader: SnapshotReader, check: IntegrityCheck) -> DataFrame:
    key = _concat_columns(",".join(check.table.key))
    value = F.col("value")
    rows = reader.read(check.table).select(
        key.alias("key"), _concat_columns(check.column).alias("value")
    )
    if check.rule == "key":
        duplicate_keys = rows.groupBy("value").count().where(F.col("count") > 1)
        violations = union_by_name(
            rows.where(value.isNull()), rows.join(duplicate_keys, "value", "left_semi")
        )
    elif check.rule == "required":
        violations = rows.where(value.isNull())
    elif check.rule == "allowed":
        violations = rows.where(~value.isin(*_ALLOWED_VALUES[check.column]))
    else:
        target_keys = (
            reader.read(check.target)
            .select(F.col(check.column).alias("value"))
            .distinct()
        )
        violations = lookup_join(
            rows.where(value.isNotNull()), target_keys, "value", "left_anti"
        )
    return violations.select(*check.labels(), "key", "value")


def _concat_columns(columns: str) -> Column:
    """Join the values of the comma-separated ``columns`` with commas; null if any value is null."""
    first, *rest = (F.col(name).cast("string") for name in columns.split(","))
    return F.concat(first, *(F.concat(F.lit(","), column) for column in rest))
