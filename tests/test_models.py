"""Tests for model quality on held-out data and for data leakage. Chat messages are synthetic."""

from datetime import timedelta

import pandas as pd
import pytest
from clicktill.models.propensity import score_purchase_propensity
from clicktill.models.topic_classifier import (
    FALLBACK_TOPIC,
    TopicModel,
    classify_messages,
    train_topic_model,
)
from clicktill.models.value_forecast import forecast_customer_value
from clicktill.queries.defaults import (
    FORECAST_CUTOFF,
    PROPENSITY_TEST_PERIOD,
    PROPENSITY_TRAIN_BEFORE,
    TOPICS_TRAIN_BEFORE,
)
from clicktill.queries.inputs import read_landed_feed, read_stored_tables
from clicktill.queries.sql import load_statement
from clicktill.schemas import TOPIC_LABELS
from tests.support import (
    assert_same_rows,
    collect_sorted,
    create_df,
    run_sql,
    collect_tuples,
)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def score_propensity(tables):
    return score_purchase_propensity(
        tables, PROPENSITY_TRAIN_BEFORE, PROPENSITY_TEST_PERIOD
    )


def test_topic_accuracy_on_held_out_messages(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    messages = read_stored_tables(spark, data_dir).messages
    labels = read_landed_feed(spark, data_dir, TOPIC_LABELS)
    predictions, metrics = classify_messages(
        messages, labels, TOPICS_TRAIN_BEFORE, str(tmp_path)
    )
    test_pdf = predictions.where("split = 'test'").join(labels, "message_id").toPandas()
    accuracy = (test_pdf.topic == test_pdf.predicted_topic).mean()
    assert accuracy >= 0.75
    assert metrics["test_accuracy"] == pytest.approx(accuracy)


def test_topic_model_supports_high_cardinality_labels(spark, tmp_path):
    examples = [("x", f"t{n}") for n in range(1001)] + [("y", "z")] * 9
    train_topic_model(
        create_df(spark, "body string, topic string", examples), str(tmp_path)
    )
    predictions = TopicModel(spark, str(tmp_path)).predict(
        create_df(spark, "body string", [("y",)])
    )
    assert predictions.first().predicted_topic == "z"


@pytest.mark.parametrize(
    ("taught", "predicted"),
    [
        ({"a": "price", "b": "booking"}, ["price", "booking", "price", "booking"]),
        ({"a": "price"}, ["price"] * 4),
        ({}, [FALLBACK_TOPIC] * 4),
    ],
)
def test_predicts_only_topics_from_training_labels(spark, tmp_path, taught, predicted):
    before_cutoff = TOPICS_TRAIN_BEFORE - timedelta(microseconds=1)
    messages = [
        ("a", "in", "giá bao nhiêu", before_cutoff),
        ("b", "in", "đặt lịch giúp", before_cutoff),
        ("c", "in", "GIA bao nhieu", TOPICS_TRAIN_BEFORE),
        ("d", "in", "😊 " * 3000 + "đặt lịch", None),
        ("e", "in", "", before_cutoff),
        ("f", "in", None, before_cutoff),
        ("g", "out", "giá", before_cutoff),
    ]
    schema = "message_id string, direction string, body string, sent_at timestamp"
    result, _ = classify_messages(
        create_df(spark, schema, messages),
        create_df(
            spark, TOPIC_LABELS, {**taught, **dict.fromkeys("cdefg", "unseen")}.items()
        ),
        TOPICS_TRAIN_BEFORE,
        str(tmp_path),
    )
    splits = [
        "train" if message_id in taught else "unlabelled" for message_id in "ab"
    ] + ["test"] * 2
    assert collect_sorted(result) == list(zip("abcd", splits, predicted))


def test_propensity_auc_on_held_out_contacts(spark, samples):
    data_dir = str(samples / "sf0.1")
    predictions, metrics = score_propensity(read_stored_tables(spark, data_dir))
    assert_same_rows(
        predictions.drop("score"),
        run_sql(data_dir, load_statement("purchase_outcomes")),
    )
    test_pdf = predictions.where("split = 'test'").toPandas()
    assert auc(test_pdf.score, test_pdf.bought) >= 0.62
    assert metrics["test_auc"] == pytest.approx(
        auc(test_pdf.score, test_pdf.bought), abs=0.005
    )


def test_forecast_accuracy_against_actual_revenue(spark, samples):
    orders = read_stored_tables(spark, str(samples / "sf0.1")).orders
    forecast, metrics = forecast_customer_value(orders, FORECAST_CUTOFF)
    forecast_pdf = forecast.toPandas()
    assert auc(forecast_pdf.forecast_revenue, forecast_pdf.actual_revenue > 0) >= 0.68
    assert metrics["forecast_to_actual"] == pytest.approx(1, abs=0.25)
