"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.llm.documents import DOC_KEY, doc_key
from clicktill.llm.totals import with_prefix_sums
from clicktill.llm.words import word_count
from clicktill.sources.scratch import materialize_scratch_table


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = docs.select(F.col(source_col).alias("name")).distinct()
    sources = sources.withColumn("is_null", F.isnull("name"))
    ranked = with_prefix_sums(sources, ["is_null", "name"], rank=F.lit(1))
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("rank") % len(cycle)).cast("int")
    )
    return ranked.select(F.col("name").alias(source_col), weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Plan a weighted source mix with a token budget of ``budget_share`` times the corpus size.

    Each source is a queue of documents, shuffled by a seeded hash and repeated for up to
    ``max_epochs`` epochs. A sample is one document in one epoch, and its virtual finish time is
    (cumulative source tokens) / weight. Samples are range-sorted by that time and truncated at the
    boundary nearest the budget, so sources stay in proportion throughout the mix and an exhausted
    source's share is redistributed. No source starts a sample past its target, so each ends within
    one of its own documents of that target.

    ``size`` is a document's token count and defaults to its word count. ``weights`` has the source
    column and ``weight``. Weights of duplicate sources are summed, and sources without a positive
    weight are excluded from the mix.

    Returns one row per input row with its id, ``size``, ``source_size``, the source's ``target``,
    ``taken`` (tokens sampled), ``positions`` in the mix (zero-based, one per sample) and
    ``doc_key``. Null is treated as a regular source. Null and empty texts have size 0 and consume
    no budget; long texts are never split. Ties are broken by epoch, source and queue order.
    Duplicate rows are queued separately, and empty input produces empty output.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    n_tokens = (
        word_count(text_col) if size is None else F.zeroifnull(size).cast("bigint")
    )
    doc_sizes = materialize_scratch_table(
        docs.select(
            doc_key(id_col, text_col).alias(DOC_KEY),
            _source_key(source_col),
            n_tokens.alias("size"),
        )
    )
    shuffled = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), DOC_KEY))
    queued = materialize_scratch_table(
        with_prefix_sums(
            shuffled, ["source", "draw", DOC_KEY], ahead=F.col("size"), row=F.lit(1)
        )
    )
    sources = _weighted_sources(
        queued, weights.select(_source_key(source_col), "weight")
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    tokens_per_weight = _solve_tokens_per_weight(sources, budget, max_epochs)
    target = F.least(
        F.col("weight") * tokens_per_weight, F.col("source_size") * max_epochs
    )
    queued = queued.join(sources.withColumn("target", target), "source")

    positions = F.coalesce("positions", F.array())
    return queued.join(
        _schedule_documents(queued, budget, max_epochs), "row", "left"
    ).select(
        F.col(DOC_KEY)["id"].alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(positions)).alias("taken"),
        positions.alias("positions"),
        DOC_KEY,
    )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("name")).alias("source")


def _weighted_sources(queued: DataFrame, weights: DataFrame) -> DataFrame:
    sources = queued.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("ahead").alias("source_start")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = sources.join(weights, "source", "left")
    return materialize_scratch_table(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )


def _schedule_documents(queued: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Return the ``positions`` in the mix for each ``row`` sampled within the budget."""
    samples = (
        queued.where("weight > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "served", F.expr("epoch * source_size + ahead - source_start + size")
        )
        .where("served - size < target OR served <= target")
        .withColumn("finish", F.col("served") / F.col("weight"))
        .select("finish", "row", "epoch", "size")
    )
    scheduled = with_prefix_sums(
        samples, ["finish", "epoch", "row"], spent=F.col("size"), position=F.lit(1)
    )
    return (
        scheduled.where(F.col("spent") + F.col("size") / 2 <= budget)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Solve for the tokens per unit weight that fill the budget, allowing for exhausted sources.

    Assuming that only the first k sources are exhausted gives a lower bound on the solution, and
    the maximum of those bounds over all k is exact.
    """
    capacity = F.col("source_size") * max_epochs
    weighted = sources.where("weight > 0").withColumn(
        "dry_at", capacity / F.col("weight")
    )
    total_capacity = weighted.agg(F.sum(capacity)).first()[0] or 0
    running_totals = with_prefix_sums(
        weighted.withColumn("order", -F.col("dry_at")),
        ["order", "source"],
        later_supply=capacity,
        later_weight=F.col("weight"),
    )
    remaining_budget = budget - (total_capacity - F.col("later_supply") - capacity)
    tokens_per_weight = F.max(
        remaining_budget / (F.col("later_weight") + F.col("weight"))
    )
    return running_totals.agg(tokens_per_weight).first()[0] or 0.0
