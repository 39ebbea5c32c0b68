"""Queries that train a model, export its holdout metrics, and return its predictions."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clicktill.models import propensity, value_forecast
from clicktill.models.chance import ScoringResult
from clicktill.models.topic_classifier import classify_messages
from clicktill.period import Period
from clicktill.queries import defaults
from clicktill.queries.inputs import read_landed_feed, read_stored_tables
from clicktill.schemas import TOPIC_LABELS
from clicktill.sources.files import Folder
from clicktill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def topic_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = defaults.TOPICS_TRAIN_BEFORE,
) -> DataFrame:
    """Predict each customer message's main topic with a classifier trained on staff labels."""
    messages = read_stored_tables(spark, data_dir).messages
    labels = read_landed_feed(spark, data_dir, TOPIC_LABELS)
    return _log_metrics_and_get_rows(
        classify_messages(
            messages, labels, train_before, new_scratch_path(spark, "model")
        )
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    train_before: date = defaults.PROPENSITY_TRAIN_BEFORE,
    test: Period = defaults.PROPENSITY_TEST_PERIOD,
) -> DataFrame:
    """Predict each contact's two-week purchase probability from their first day of chat."""
    return _log_metrics_and_get_rows(
        propensity.score_purchase_propensity(
            read_stored_tables(spark, data_dir), train_before, test
        )
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast revenue per paying customer (keyed by phone) for the 30 days after the cutoff."""
    return _log_metrics_and_get_rows(
        value_forecast.forecast_customer_value(
            read_stored_tables(spark, data_dir).orders, cutoff
        )
    )


def _log_metrics_and_get_rows(result: ScoringResult) -> DataFrame:
    spark = result.rows.sparkSession
    export_folder = Folder(spark, new_scratch_path(spark, "export"))
    export_folder.create_text("quality.json", json.dumps(result.quality))
    log.info("model quality %s, exported to %s", result.quality, export_folder.uri)
    return result.rows
