"""Training and evaluation helpers for binary classification."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ScoringResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data (None where undefined)."""

    rows: DataFrame
    quality: dict[str, float | None]


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return it as an expression over the feature columns.

    Falls back to a Laplace-smoothed base rate unless the training data contains both classes.
    """
    count, positives = _count_outcomes(train_df, label_col)
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    labelled = vectors.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC of the scores, or None unless both classes are present."""
    count, positives = _count_outcomes(df, label_col)
    if positives in (0, count):
        return None
    labelled = df.select(score_col, F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if(label_col)).first())
