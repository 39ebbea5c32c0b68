"""Revenue forecast per customer phone number, from recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import total
from clicktill.functions.text import is_non_empty
from clicktill.functions.times import to_micros, micros_between
from clicktill.models.chance import ScoringResult, area_under_roc, fit_probability
from clicktill.sources.scratch import truncate_lineage

HORIZON = timedelta(days=30)

_FEATURES = (
    "idle",
    "log_idle",
    "log_tenure",
    "log_orders",
    "log_recent_orders",
    "is_repeat",
)


def forecast_customer_value(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> ScoringResult:
    """Return forecast and actual revenue per phone number for the ``horizon`` after ``cutoff``.

    The forecast is the purchase probability times the customer's average order value (AOV), scaled
    to buyers' spend per horizon. The probability and scale are fitted on the horizon ending at the
    cutoff, using features as of its start, so no data after the cutoff can leak into a forecast.
    """
    orders = orders.where(is_non_empty("phone") & F.col("ordered_at").isNotNull())
    history = orders.where(F.col("ordered_at") < cutoff)
    train_df = truncate_lineage(
        _build_customer_features(history, cutoff - horizon, horizon)
    )
    probability = fit_probability(train_df, _FEATURES, "buys")
    spend_multiplier, mean_aov = (
        train_df.where("buys")
        .agg(F.try_divide(F.sum("actual_revenue"), F.sum("basket")), F.avg("basket"))
        .first()
    )
    # Smooth with one average order, since a customer's history may be a single refund or outlier.
    past_orders = F.col("past_orders")
    smoothed_aov = (F.col("basket") * past_orders + (mean_aov or 0)) / (past_orders + 1)
    forecast = F.round(probability * smoothed_aov * (spend_multiplier or 1)).alias(
        "forecast_revenue"
    )
    scored = truncate_lineage(
        _build_customer_features(orders, cutoff, horizon).select(
            "phone", "past_orders", "past_revenue", "actual_revenue", forecast, "buys"
        )
    )

    predicted = F.col("forecast_revenue")
    actual = F.col("actual_revenue")
    errors = scored.agg(
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        F.try_divide(F.sum(predicted), F.sum(actual)).alias("forecast_to_actual"),
    )
    metrics = {
        "auc": area_under_roc(scored, "forecast_revenue", "buys"),
        **errors.first().asDict(),
    }
    return ScoringResult(scored.drop("buys"), metrics)


def _build_customer_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features as of ``cutoff`` and next-horizon revenue for each phone with prior orders."""
    ordered_at = F.col("ordered_at")
    revenue = F.col("revenue")
    is_past = ordered_at < cutoff
    customers = (
        orders.where(ordered_at < cutoff + horizon)
        .groupBy("phone")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_past & (ordered_at >= cutoff - horizon)).alias(
                "recent_orders"
            ),
            F.min(ordered_at).alias("first_at"),
            F.max(F.when(is_past, ordered_at)).alias("last_at"),
            total(F.when(is_past, revenue)).alias("past_revenue"),
            total(F.when(~is_past, revenue)).alias("actual_revenue"),
        )
        .where(F.col("past_orders") > 0)
    )

    def horizons_since(timestamp_col: str) -> Column:
        return micros_between(timestamp_col, F.lit(cutoff)) / to_micros(horizon)

    return customers.withColumns(
        {
            "idle": horizons_since("last_at"),
            "log_idle": F.log1p(horizons_since("last_at")),
            "log_tenure": F.log1p(horizons_since("first_at")),
            "log_orders": F.log("past_orders"),
            "log_recent_orders": F.log1p("recent_orders"),
            "is_repeat": (F.col("past_orders") > 1).cast("double"),
            "basket": F.floor(
                F.greatest("past_revenue", F.lit(0)) / F.col("past_orders")
            ),
            "buys": F.col("actual_revenue") > 0,
        }
    )
