"""Classifier for a message's main topic, trained on staff-assigned labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.text import (
    is_non_empty,
    strip_accents,
    word_bigrams,
    tokenize_words,
)
from clicktill.models.chance import ScoringResult
from clicktill.operators.frames import with_computed
from clicktill.operators.messages import filter_inbound
from clicktill.operators.skew import ensure_parallelism
from clicktill.sources.scratch import truncate_lineage

FALLBACK_TOPIC = "other"

_HASH_BUCKETS = 2**14
_PIPELINE_DIR = "pipeline"


def classify_messages(
    messages: DataFrame, labels: DataFrame, train_before: datetime, model_dir: str
) -> ScoringResult:
    """Train on labelled messages sent before ``train_before``, then classify all inbound texts.

    The model is saved to ``model_dir``, which must be a new directory, and reloaded for scoring.
    Accuracy is measured on the labelled messages held out from training.
    """
    split = (
        F.when(F.col("topic").isNull(), "unlabelled")
        .when(F.col("sent_at") < train_before, "train")
        .otherwise("test")
    )
    texts = (
        ensure_parallelism(filter_inbound(messages))
        .where(is_non_empty("body"))
        .join(labels, "message_id", "left")
        .select("message_id", "body", "topic", split.alias("split"))
    )
    labelled = truncate_lineage(texts.where(F.col("topic").isNotNull()))
    train_topic_model(labelled.where(F.col("split") == "train"), model_dir)
    model = TopicModel(messages.sparkSession, model_dir)

    is_correct = (F.col("predicted_topic") == F.col("topic")).cast("int")
    test_predictions = model.predict(labelled.where(F.col("split") == "test"))
    metrics = (
        test_predictions.agg(F.avg(is_correct).alias("test_accuracy")).first().asDict()
    )
    return ScoringResult(
        model.predict(texts).select("message_id", "split", "predicted_topic"), metrics
    )


def train_topic_model(train_df: DataFrame, model_dir: str) -> None:
    """Train a model to predict ``topic`` from ``body`` and save it to a new ``model_dir``."""
    if train_df.isEmpty():
        fallback = f"SELECT *, '{FALLBACK_TOPIC}' AS predicted_topic FROM __THIS__"
        stages = [SQLTransformer(statement=fallback)]
    else:
        indexer = StringIndexer(
            inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
        )
        indexer_model = indexer.fit(train_df)
        classifier = NaiveBayes(smoothing=0.5, rawPredictionCol="", probabilityCol="")
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_topic"
        )
        vectors = _with_features(indexer_model.transform(train_df))
        stages = [
            classifier.fit(vectors),
            label_converter.setLabels(indexer_model.labels),
        ]
    PipelineModel(stages).save(f"{model_dir}/{_PIPELINE_DIR}")


class TopicModel:
    """A saved topic classifier. Scoring requires no shuffle and supports streaming DataFrames."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._model = (
            PipelineModel.read().session(spark).load(f"{model_dir}/{_PIPELINE_DIR}")
        )

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_topic`` to rows with a non-null ``body``."""
        scored = self._model.transform(_with_features(messages))
        return scored.select(*messages.columns, "predicted_topic")


def _with_features(messages: DataFrame) -> DataFrame:
    """Add ``features``: a binary vector of the body's hashed unigrams and bigrams, ignoring accents."""
    tokens = with_computed(messages, words=tokenize_words(strip_accents("body")))
    terms = tokens.withColumn("terms", F.concat("words", word_bigrams("words")))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hashing_tf.setBinary(True).transform(terms)
