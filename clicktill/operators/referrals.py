"""Assign sequential, replay-stable surrogate keys to referrals, which have no natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.operators.sequences import with_row_number
from clicktill.schemas import REFERRALS
from clicktill.sources.tables import conform_to_schema


def to_referral_rows(referrals: DataFrame) -> DataFrame:
    """Conform feed referrals to the referrals table schema, without the ``id`` column."""
    renamed = referrals.withColumnsRenamed(
        {"arrival": "first_arrival", "received_at": "created_at"}
    )
    return conform_to_schema(renamed, REFERRALS.stored_columns).drop("id")


def assign_referral_ids(new_referrals: DataFrame, max_id: int) -> DataFrame:
    """Assign sequential ids above ``max_id`` to new referrals, in arrival order.

    Stored ids never change, so a referral ingested late gets a higher id than later arrivals.
    """
    return with_row_number(new_referrals, ["first_arrival"], "id").withColumn(
        "id", F.col("id") + max_id
    )
