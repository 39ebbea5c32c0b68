"""Compute the probability of reaching success from each state of an absorbing Markov chain.

The probabilities solve ``x = direct + P x``. Both the matrix and the vector stay distributed: each
iteration is a join and a sum. Fixed-point iteration converges slowly on cycles with a low exit
probability, so every few steps the iterates are combined to minimize the residual (reduced rank
extrapolation). This collects only a small, fixed number of inner products to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clicktill.operators.frames import union_by_name
from clicktill.operators.skew import lookup_join, make_reusable_lookup
from clicktill.sources.scratch import release_scratch_tables, materialize_scratch_table

_STEPS = 8
_PAIRS = list(combinations_with_replacement(range(_STEPS), 2))


def absorption_probability(
    states: DataFrame, transitions: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Return each state's success probability as ``chance``, exactly 0 if success is unreachable.

    ``states`` has each state's ``visits`` and the ``successes`` that directly followed them.
    ``transitions`` has the count (``times``) of each ``state`` to ``next`` transition. All other
    visits ended in failure. Every journey terminates, so the iteration is guaranteed to converge.
    """
    matrix = materialize_scratch_table(_build_transition_matrix(states, transitions))
    # Partition by state so iterations avoid a shuffle as long as the vector can be broadcast.
    join_matrix = make_reusable_lookup(matrix.repartition("state"), "next")
    checkpoint = estimate = matrix.where("is_own").select(
        "state", F.col("direct").alias("x0")
    )
    while True:
        iterates = estimate.select(
            "state", *(F.col("x0").alias(f"x{i}") for i in range(_STEPS + 1))
        )
        for _ in range(_STEPS):
            iterates = _step(join_matrix(iterates.withColumnRenamed("state", "next")))
        previous = checkpoint
        checkpoint = materialize_scratch_table(iterates)
        release_scratch_tables(previous)
        residual_stats = _measure_changes(checkpoint)
        if (residual_stats["largest"] or 0) <= tolerance:
            probability = F.least(F.greatest("x0", F.lit(0.0)), F.lit(1.0))
            return checkpoint.select("state", probability.alias("chance"))
        estimate = checkpoint.select(
            "state", _extrapolate_iterates(residual_stats).alias("x0")
        )


def _build_transition_matrix(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return transition probabilities, plus a self-entry per state to carry earlier iterates."""
    transition_entries = lookup_join(
        transitions, states.select("state", "visits"), "state"
    ).select("state", "next", (F.col("times") / F.col("visits")).alias("probability"))
    self_entries = states.select(
        "state",
        F.col("state").alias("next"),
        "visits",
        (F.col("successes") / F.col("visits")).alias("direct"),
        F.lit(True).alias("is_own"),
    )
    return union_by_name(transition_entries, self_entries)


def _step(entries: DataFrame) -> DataFrame:
    """Compute the next iterate as ``x0`` and shift the earlier ones to ``x1``, ``x2`` and so on."""
    return entries.groupBy("state").agg(
        F.expr("sum(if(is_own, direct, probability * x0)) AS x0"),
        *(
            F.expr(f"max(if(is_own, x{lag}, NULL)) AS x{lag + 1}")
            for lag in range(_STEPS)
        ),
        F.expr("max(visits) AS weight"),
    )


def _measure_changes(iterates: DataFrame) -> Row:
    """Return the last step's maximum absolute residual and the inner products of all residuals.

    Weighting by visits gives a norm in which the residual never increases between steps.
    """
    inner_products = (
        F.expr(
            f"sum(weight * (x{i} - x{i + 1}) * (x{j} - x{j + 1})) AS product_{i}_{j}"
        )
        for i, j in _PAIRS
    )
    return iterates.agg(F.expr("max(abs(x0 - x1)) AS largest"), *inner_products).first()


def _extrapolate_iterates(residual_stats: Row) -> Column:
    """Combine the iterates using weights that sum to 1 and minimize the residual."""
    gram = np.empty((_STEPS, _STEPS))
    for i, j in _PAIRS:
        gram[i, j] = gram[j, i] = residual_stats[f"product_{i}_{j}"]
    # Residuals are nearly collinear and vary widely in magnitude, so scale and regularize.
    scale = 1 / np.sqrt(np.diag(gram))
    regularized = gram * np.outer(scale, scale) + 1e-13 * np.eye(_STEPS)
    weights = np.linalg.solve(regularized, scale) * scale
    weights /= weights.sum()
    corrections = (
        float(weights[i]) * (F.col(f"x{i}") - F.col("x0")) for i in range(1, _STEPS)
    )
    return F.col("x0") + sum(corrections)
