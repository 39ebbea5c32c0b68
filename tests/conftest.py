"""Shared fixtures for the Spark session, sample data and Spark config overrides."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from clicktill.operators.skew import ROWS_PER_TASK_SETTING
from clicktill.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def interpreted(spark: SparkSession) -> Iterator[None]:
    """Disable code generation, which costs far more time than it saves on a few hundred rows."""
    overrides = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def all_keys_hot(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable auto-broadcast and split keys."""
    overrides = {
        ROWS_PER_TASK_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small keys", "hot keys"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test with and without hot-key splitting."""
    if request.param == "hot keys":
        request.getfixturevalue("all_keys_hot")
