"""Identity resolution: group transitively linked psids and phones into people or households."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.text import is_non_empty
from clicktill.operators.components import connected_components
from clicktill.operators.frames import union_by_name
from clicktill.operators.skew import lookup_join

# A phone linked to more psids than this is treated as a placeholder or hotline, not a household.
MAX_PSIDS_PER_PHONE = 20


class ResolvedIdentities(NamedTuple):
    """Mappings from psids and phones to ``person_id``, which is the person's lowest psid."""

    psids: DataFrame
    """Every ``psid`` with its ``person_id``."""

    phones: DataFrame
    """Every ``phone`` linked to a psid, with its ``person_id`` (null for placeholder phones)."""


def resolve_identities(
    customers: DataFrame,
    orders: DataFrame,
    max_psids_per_phone: int = MAX_PSIDS_PER_PHONE,
) -> ResolvedIdentities:
    """Cluster the psids and phones that appear together on a customer or an order."""
    identifiers = union_by_name(
        customers.select("psid", "phone"), orders.select("psid", "phone")
    )
    identifiers = identifiers.where(is_non_empty("psid"))
    links = identifiers.where(is_non_empty("phone")).distinct()
    # Linking a phone's psids to the lowest one connects them without generating every pair.
    anchors = links.groupBy("phone").agg(
        F.when(F.count("*") <= max_psids_per_phone, F.min("psid")).alias("anchor")
    )
    components = connected_components(
        lookup_join(links, anchors, "phone"), "psid", "anchor"
    )

    person_id = F.coalesce("root", "node").alias("person_id")
    psids = (
        identifiers.select(F.col("psid").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    phones = lookup_join(
        anchors.withColumnRenamed("anchor", "node"), components, "node", "left"
    )
    return ResolvedIdentities(
        psids.select(F.col("node").alias("psid"), person_id),
        phones.select("phone", person_id),
    )


def identity_clusters(identities: ResolvedIdentities) -> DataFrame:
    """Return each psid with its ``person_id`` and that person's psid and phone counts."""
    cluster_sizes = (
        union_by_name(identities.psids, identities.phones)
        .groupBy("person_id")
        .agg(F.count("psid").alias("psids"), F.count("phone").alias("phones"))
    )
    return lookup_join(identities.psids, cluster_sizes, "person_id").select(
        "psid", "person_id", "psids", "phones"
    )
