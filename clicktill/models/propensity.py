"""Purchase propensity model for new contacts, based on their first day of chat activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero
from clicktill.functions.phones import extract_mobile_number
from clicktill.functions.text import contains_any, is_non_empty
from clicktill.functions.times import local_date, to_micros, micros_between
from clicktill.models.chance import ScoringResult, area_under_roc, fit_probability
from clicktill.operators.credits import explode_owner_keys
from clicktill.operators.frames import union_by_name, with_computed
from clicktill.operators.messages import (
    first_inbound,
    filter_inbound_with_sender_and_time,
)
from clicktill.operators.sequences import as_of_join
from clicktill.operators.skew import lookup_join, ensure_parallelism
from clicktill.operators.touches import AD_SOURCE
from clicktill.period import Period
from clicktill.reports.topics import TOPIC_KEYWORDS
from clicktill.sources.scratch import truncate_lineage, materialize_scratch_table
from clicktill.sources.tables import Tables

FEATURE_WINDOW = timedelta(hours=24)
CONVERSION_WINDOW = timedelta(days=14)


def score_purchase_propensity(
    tables: Tables, train_before: date, test_period: Period
) -> ScoringResult:
    """Predict the probability of ordering within two weeks for every contact who sent a message.

    Trains on contacts whose first message precedes ``train_before`` and evaluates on those whose
    first message is in ``test_period``. Orders and stored phone numbers are used only for the
    ``bought`` label, never as features.
    """
    first_messages = materialize_scratch_table(first_inbound(tables.messages))
    features = _build_first_day_features(tables, first_messages)
    split = (
        F.when(local_date("first_inbound_at", test_period.tz) < train_before, "train")
        .when(test_period.contains("first_inbound_at"), "test")
        .otherwise("other")
    )
    labels = _build_labels(tables, first_messages).withColumn("split", split)
    contacts = truncate_lineage(labels.join(features, "psid"))
    feature_cols = [name for name in features.columns if name != "psid"]
    score = fit_probability(
        contacts.where(F.col("split") == "train"), feature_cols, "bought"
    )
    scored = contacts.select(
        "psid", "first_inbound_at", "split", "bought", score.alias("score")
    )

    test_df = scored.where(F.col("split") == "test")
    metrics = {"test_auc": area_under_roc(test_df, "score", "bought")}
    return ScoringResult(scored, metrics)


def _build_first_day_features(tables: Tables, first_messages: DataFrame) -> DataFrame:
    """Build numeric features per psid from its activity up to a day after its first message."""
    messages = with_computed(
        ensure_parallelism(filter_inbound_with_sender_and_time(tables.messages)),
        text=F.lower("body"),
    )
    flags = {
        topic: contains_any(F.col("text"), keywords)
        for topic, keywords in TOPIC_KEYWORDS.items()
    }
    flags["gave_phone"] = extract_mobile_number("body").isNotNull()
    # Extract features first to avoid shuffling the message text.
    events = union_by_name(
        messages.select(
            "psid",
            F.xxhash64("message_id").alias("id"),
            F.col("sent_at").alias("at"),
            coalesce_zero(F.length("body")).alias("characters"),
            *(flag.alias(name) for name, flag in flags.items()),
        ),
        tables.referrals.select(
            "psid", "id", F.col("referred_at").alias("at"), "source"
        ),
    )
    from_ad = F.col("source") == AD_SOURCE
    return (
        lookup_join(events, first_messages, "psid")
        .where(micros_between("first_inbound_at", "at") <= to_micros(FEATURE_WINDOW))
        .groupBy("psid")
        .agg(
            F.log1p(F.count("characters")).alias("messages"),
            F.log1p(F.avg("characters")).alias("message_length"),
            _any_indicator(from_ad).alias("clicked_ad"),
            _any_indicator(~from_ad).alias("clicked_link"),
            *(_any_indicator(F.col(name)).alias(name) for name in flags),
        )
    )


def _build_labels(tables: Tables, first_messages: DataFrame) -> DataFrame:
    """Label whether each contact's next order, matched by psid or phone, is in the conversion window."""
    phones = tables.customers.where(is_non_empty("phone")).select("psid", "phone")
    contacts = explode_owner_keys(first_messages.join(phones, "psid", "left"))
    order_times = (
        explode_owner_keys(tables.orders).select("owner", "ordered_at").distinct()
    )
    in_window = micros_between("first_inbound_at", "ordered_at") <= to_micros(
        CONVERSION_WINDOW
    )
    return (
        as_of_join(
            contacts, order_times, "owner", "first_inbound_at", "ordered_at", "forward"
        )
        .groupBy("psid", "first_inbound_at")
        .agg((F.count_if(in_window) > 0).alias("bought"))
    )


def _any_indicator(condition: Column) -> Column:
    return (F.count_if(condition) > 0).cast("double")
