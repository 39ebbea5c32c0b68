"""Keyword-based topic classification and frequent phrase analysis of customer messages."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import total, sum_columns
from clicktill.functions.text import contains_any, tokenize_words
from clicktill.operators.frames import with_computed
from clicktill.operators.messages import filter_inbound
from clicktill.operators.skew import ensure_parallelism
from clicktill.operators.touches import get_last_touch_ads
from clicktill.period import Period
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.tables import Tables

Keywords = Mapping[str, Sequence[str]]

# A message matches a topic if its lowercased body contains any of the topic's keywords.
TOPIC_KEYWORDS: Keywords = {
    "price": ("giá", "bao nhiêu", "chi phí"),
    "booking": ("đặt lịch", "hẹn", "book"),
    "body_area": ("nách", "tay", "chân"),
    "combo": ("combo", "toàn thân", "fullbody"),
    "location": ("địa chỉ", "cơ sở", "chi nhánh"),
    "loyalty": ("khách cũ", "ưu đãi", "thành viên"),
}

# Merge per-task sketches in this many groups to avoid merging them all in a single task.
_SKETCH_GROUPS = 256


def demand_topics(
    tables: Tables, period: Period, keywords: Keywords = TOPIC_KEYWORDS
) -> DataFrame:
    """Rank topics by inbound message count in the period, including topics with no mentions."""
    mentions = _count_topic_mentions(
        tables.messages.where(period.contains("sent_at")), keywords
    )
    topic_metrics = (
        F.struct(
            (-total(F.when(F.col("topic") == topic, F.col("messages")))).alias("fewer"),
            F.lit(topic).alias("topic"),
            F.count(F.when(F.col("topic") == topic, F.col("psid"))).alias("contacts"),
        )
        for topic in keywords
    )
    ranking = mentions.agg(F.sort_array(F.array(*topic_metrics)).alias("ranking"))
    return ranking.select(F.posexplode("ranking").alias("place", "row")).select(
        "row.topic",
        (-F.col("row.fewer")).alias("messages"),
        "row.contacts",
        (F.col("place") + 1).alias("topic_rank"),
    )


def topics_by_ad(tables: Tables, keywords: Keywords = TOPIC_KEYWORDS) -> DataFrame:
    """Count inbound messages and contacts per last-touch ad and topic, over all time."""
    return (
        _count_topic_mentions(tables.messages, keywords)
        .join(
            get_last_touch_ads(tables.referrals).where(F.col("ad_id").isNotNull()),
            "psid",
        )
        .groupBy("ad_id", "topic")
        .agg(*sum_columns("messages"), F.count("*").alias("contacts"))
    )


def frequent_phrases(tables: Tables, support: float = 0.002) -> DataFrame:
    """Find bigrams in inbound messages with a relative frequency of at least ``support``.

    Each task keeps a fixed-size frequent-items sketch, so raw bigrams are never shuffled. The count
    error is less than ``support / 4`` times the total. Bigrams that reach ``support`` are always
    returned, and those below ``support / 2`` never are.
    """
    sketch_size = F.lit(math.ceil(20 / support))
    tokenized = with_computed(
        ensure_parallelism(filter_inbound(tables.messages)),
        words=tokenize_words(F.lower("body")),
    )
    # Build bigrams after exploding, because higher-order array functions do not support codegen.
    bigram = F.concat_ws(" ", F.get("words", F.col("place") - 1), "word")
    sketches = truncate_lineage(
        tokenized.select("words", F.posexplode("words").alias("place", "word"))
        .where(F.col("place") > 0)
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.call_function("approx_top_k", bigram, sketch_size, sketch_size).alias(
                "top"
            ),
            F.count("*").alias("phrases"),
        )
    )
    (total_phrases,) = sketches.agg(total("phrases")).first()
    return (
        sketches.select(F.inline("top").alias("phrase", "occurrences"))
        .groupBy("phrase")
        .agg(
            *sum_columns("occurrences"),
            F.lit(total_phrases).cast("bigint").alias("total_phrases"),
        )
        .where(F.col("occurrences") >= total_phrases * support * 0.75)
    )


def _count_topic_mentions(messages: DataFrame, keywords: Keywords) -> DataFrame:
    """Count inbound ``messages`` per ``psid`` and ``topic``."""
    topics = F.array(
        *(
            F.when(contains_any(F.col("text"), terms), topic)
            for topic, terms in keywords.items()
        )
    )
    return (
        with_computed(filter_inbound(messages), text=F.lower("body"))
        .select("psid", F.explode(topics).alias("topic"))
        .where(F.col("topic").isNotNull())
        .groupBy("psid", "topic")
        .agg(F.count("*").alias("messages"))
    )
