"""Fixtures that exercise the large-corpus code paths on small inputs."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Spread groups across many Arrow batches and tasks, and disable automatic broadcast joins."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
