"""Bootstrap a store: create its tables and expose them and the built-in views by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.frames import union_by_name
from clicktill.operators.touches import last_touch
from clicktill.reports.attribution import lifetime_attribution
from clicktill.reports.coverage import daily_coverage
from clicktill.schemas import BUSINESS_TABLES, Table
from clicktill.session import run_concurrently
from clicktill.sources.store import SnapshotReader, Store
from clicktill.sources.tables import Tables

TABLES = {table.name: table for table in BUSINESS_TABLES}
VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "last_touch": lambda tables: last_touch(tables.referrals),
    "daily_coverage": daily_coverage,
    "lifetime_attribution": lifetime_attribution,
}


class StoreCatalog(Store):
    """A catalog that exposes a store's :data:`TABLES` and :data:`VIEWS` by name.

    Names are resolved on every access, so they reflect the latest batch committed by any process.
    """

    def table(self, name: str) -> DataFrame:
        return _read_table_by_name(self.reader(), name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that may reference any table or view in the catalog."""
        reader = self.reader()
        referenced = {
            name: _read_table_by_name(reader, name)
            for name in (*TABLES, *VIEWS)
            if name in query.lower()
        }
        if not referenced:
            return self.spark.sql(query)
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **referenced)

    def row_counts(self) -> DataFrame:
        """Return the ``name``, ``kind`` and number of ``rows`` of each table and view."""
        kinds = dict.fromkeys(TABLES, "table") | dict.fromkeys(VIEWS, "view")
        return union_by_name(
            *(
                self.table(name).agg(
                    F.lit(name).alias("name"),
                    F.lit(kind).alias("kind"),
                    F.count("*").alias("rows"),
                )
                for name, kind in kinds.items()
            )
        )


def start_store(spark: SparkSession, store_dir: str) -> StoreCatalog:
    """Create any missing business tables as empty tables. Existing tables are unchanged."""
    store = StoreCatalog(spark, store_dir)
    if not (
        store.folder.exists(".") and all(map(store.reader().has_table, BUSINESS_TABLES))
    ):
        with store.batch() as batch:
            for table in BUSINESS_TABLES:
                batch.create(table)
    return store


def query_store(spark: SparkSession, store_dir: str, sql: str) -> DataFrame:
    """Run a SQL query over a store's tables and built-in views."""
    return StoreCatalog(spark, store_dir).sql(sql)


def import_tables(spark: SparkSession, source_dir: str, store_dir: str) -> None:
    """Import a dump of the business tables into the store, skipping keys that already exist."""
    source = Store(spark, source_dir).reader()

    def copy_table(table: Table) -> None:
        batch.append(table, batch.unseen(table, source.read(table)))

    with Store(spark, store_dir).batch() as batch:
        run_concurrently(
            spark, [partial(copy_table, table) for table in BUSINESS_TABLES]
        )
        batch.marker.highest_referral_id = None


def _read_table_by_name(reader: SnapshotReader, name: str) -> DataFrame:
    if name in VIEWS:
        return VIEWS[name](Tables(reader.read))
    return reader.read(TABLES[name]).select(*TABLES[name].columns)
