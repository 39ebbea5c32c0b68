"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktill.schemas import Feed, Table, to_ddl
from clicktill.sources import markers

RECEIVED_AT = datetime(2026, 6, 25, 3, tzinfo=UTC)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(
    schema: Table | Feed | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table with the given schema from tuples or dicts. Omitted columns are null."""
    ddl = schema if isinstance(schema, str) else to_ddl(schema.columns)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: Table | Feed | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(data_dir: Path, schema: Table | Feed, rows: Iterable[Mapping]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    path = data_dir / f"{schema.name}.parquet"
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def make_payloads(
    *bodies: object, route: str | None = None, first_id: int = 0
) -> list[dict]:
    """Build feed rows one second apart, serializing bodies other than strings and None to JSON."""
    return [
        {
            "payload_id": payload_id,
            "received_at": RECEIVED_AT + timedelta(seconds=payload_id),
            "route": route,
            "payload": (
                body if body is None or isinstance(body, str) else json.dumps(body)
            ),
        }
        for payload_id, body in enumerate(bodies, first_id)
    ]


def make_chat_body(*events: dict, sender: str = "u1", platform: str = "page") -> dict:
    """Build a webhook body for page ``p1``, using ``sender`` for events that do not specify one."""
    messaging = [
        {"sender": {"id": sender}, "recipient": {"id": "p1"}, **event}
        for event in events
    ]
    return {"object": platform, "entry": [{"id": "p1", "messaging": messaging}]}


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    return [tuple(row.values()) for row in data.to_pylist()]


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    return sorted(
        collect_tuples(data, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted(actual)
    expected_rows = collect_sorted(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = (
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def power_cut(
    strikes: Callable[[markers.CommitMarker], object], *, marked: bool
) -> Iterator[None]:
    """Inject a failure at the first commit marker matching ``strikes`` and expect the block to raise.

    The failure occurs just after the marker is written if ``marked`` is true, otherwise just before.
    """
    original_write_next = markers.write_next

    def write_or_fail(directory, marker):
        if marked or not strikes(marker):
            original_write_next(directory, marker)
        if strikes(marker):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(markers, "write_next", write_or_fail)
        yield


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return an equivalent DataFrame that increments ``accumulator`` each time a row is read."""

    def count_row(row):
        accumulator.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
