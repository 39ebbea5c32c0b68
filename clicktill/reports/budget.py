"""Per-ad budget recommendations based on return on ad spend (ROAS)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import ratio, sum_columns
from clicktill.period import Period
from clicktill.reports.attribution import ad_attribution
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.tables import Tables


@dataclass(frozen=True)
class BudgetPolicy:
    """Thresholds and step sizes for budget recommendations."""

    target_roas: float | None = None
    """The ROAS an ad should reach. Defaults to the overall ROAS of all ads with spend."""

    margin: float = 0.25
    """Relative deviation from the target ROAS required to scale or cut a budget."""

    evidence_orders: int = 3
    """Minimum orders, or equivalent spend at the average cost per order, to evaluate an ad."""

    scale_step: float = 0.2
    cut_step: float = 0.5


def budget_advice(
    tables: Tables, period: Period, policy: BudgetPolicy | None = None
) -> DataFrame:
    """Recommend ``scale``, ``keep``, ``wait``, ``cut`` or ``stop`` per ad with spend in the period.

    Orders are not double-counted. Ads are evaluated on ``adjusted_roas``, which shrinks their ROAS
    toward the overall ROAS with a prior weighted by the average cost of a few orders, so that one
    sale does not make a low-spend ad a top performer. ``suggested_spend`` assumes the next period
    has the same length.
    """
    policy = policy or BudgetPolicy()
    ad_metrics = truncate_lineage(
        ad_attribution(tables, period, single_credit=True).where(F.col("spend") > 0)
    )
    spend, orders, revenue = ad_metrics.agg(
        *sum_columns("spend", "orders", "revenue")
    ).first()
    overall_roas = revenue / max(spend, 1)
    avg_cost_per_order = spend / max(orders, 1)
    target_roas = (
        max(overall_roas, 0.0) if policy.target_roas is None else policy.target_roas
    )
    prior_spend = policy.evidence_orders * avg_cost_per_order

    adjusted_roas = (F.col("revenue") + prior_spend * overall_roas) / (
        F.col("spend") + prior_spend
    )
    has_insufficient_data = (F.col("orders") < policy.evidence_orders) & (
        F.col("spend") < prior_spend
    )
    is_cost_efficient = F.col("spend") <= F.col("orders") * avg_cost_per_order
    is_below_target = adjusted_roas < target_roas * (1 - policy.margin)
    is_above_target = adjusted_roas > target_roas * (1 + policy.margin)
    recommendation = (
        F.when(
            has_insufficient_data,
            _build_advice_struct(
                "wait", 0, "too little spend and too few orders to tell"
            ),
        )
        .when(
            F.col("orders") == 0,
            _build_advice_struct("stop", -1, "no order for the cost of several"),
        )
        .when(
            is_below_target,
            _build_advice_struct(
                "cut", -policy.cut_step, "return is well below target"
            ),
        )
        .when(
            is_above_target & is_cost_efficient,
            _build_advice_struct("scale", policy.scale_step, "high return, low cost"),
        )
        .when(
            is_above_target,
            _build_advice_struct(
                "keep", 0, "high return, but orders cost more than usual"
            ),
        )
        .otherwise(_build_advice_struct("keep", 0, "return is near target"))
    )
    return ad_metrics.withColumn("verdict", recommendation).select(
        "ad_id",
        "spend",
        "conversations",
        "orders",
        "revenue",
        "roas",
        ratio("spend", "conversations", 0).alias("cost_per_conversation"),
        ratio("spend", "orders", 0).alias("cost_per_order"),
        F.round(adjusted_roas, 2).alias("adjusted_roas"),
        F.round(F.lit(float(target_roas)), 2).alias("target_roas"),
        "verdict.advice",
        "verdict.reason",
        F.round(F.col("spend") * F.col("verdict.factor"))
        .cast("bigint")
        .alias("suggested_spend"),
    )


def _build_advice_struct(advice: str, budget_change: float, reason: str) -> Column:
    fields = {"advice": advice, "factor": 1.0 + budget_change, "reason": reason}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
