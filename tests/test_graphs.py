"""Test connected components and Markov chains against brute-force reference results."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from clicktill import Tables
from clicktill.operators.components import connected_components
from clicktill.operators.people import identity_clusters, resolve_identities
from clicktill.reports.journeys import journey_conversion_chance
from clicktill.schemas import CUSTOMERS, ORDERS, REFERRALS
from tests.support import RECEIVED_AT, collect_sorted, create_df, collect_tuples


def test_connected_components_of_long_chain_star_and_cycle(spark, either_path):
    chain = Random(0).sample(range(100), 100)
    edges = [*pairwise(chain), *((300, n) for n in range(200, 240))]
    edges += [(400, 401), (401, 402), (402, 400), (402, 400), (500, 500), (501, None)]
    roots = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted(roots) == [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in (*range(201, 240), 300)),
        (401, 400),
        (402, 400),
    ]


def test_phone_exceeding_max_psids_does_not_merge_identities(spark):
    links = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("1", None), ("d", "")]
    links += [(psid, "hotline") for psid in "cde"]
    links_df = create_df(spark, "psid string, phone string", links)
    assert collect_sorted(
        identity_clusters(resolve_identities(links_df, links_df, max_psids_per_phone=2))
    ) == [
        ("1", "1", 1, 0),
        *((psid, "a", 3, 2) for psid in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def create_journey_tables(spark, journeys):
    """Build referral, customer and order tables with one contact per ``(ads, converted)`` journey."""
    clicks = [
        {
            "psid": f"u{n}",
            "ad_id": ad,
            "referred_at": RECEIVED_AT + timedelta(hours=step // 2),
        }
        for n, (ads, _) in enumerate(journeys)
        for step, ad in enumerate(ads)
    ]
    invalid_clicks = [
        {**clicks[0], name: None} for name in ("psid", "ad_id", "referred_at")
    ]
    referrals = [
        {"id": n, "source": "ADS", **click}
        for n, click in enumerate(clicks + invalid_clicks)
    ]
    customers = [{"psid": f"u{n}", "phone": f"0{n}"} for n in range(len(journeys))]
    orders = [
        {"order_id": str(n), **({"psid": f"u{n}"} if n % 2 else {"phone": f"0{n}"})}
        for n, (_, converted) in enumerate(journeys)
        if converted
    ]
    rows_by_table = {REFERRALS: referrals, CUSTOMERS: customers, ORDERS: orders}
    return Tables.of(
        spark,
        {table: create_df(spark, table, rows) for table, rows in rows_by_table.items()},
    )


def reference_conversion_probabilities(journeys):
    transitions = Counter()
    for ads, converted in journeys:
        transitions.update(pairwise([*(ad for ad, _ in groupby(ads)), converted]))
    ads = sorted({ad for ad, _ in transitions})
    visits = [
        sum(count for (src, _), count in transitions.items() if src == ad) for ad in ads
    ]
    conversions = [transitions[ad, True] for ad in ads]
    transition_counts = np.array(
        [[transitions[src, dst] for dst in ads] for src in ads]
    )
    probabilities = np.linalg.solve(np.diag(visits) - transition_counts, conversions)
    return list(
        zip(
            ads,
            visits,
            conversions,
            (pytest.approx(probability, abs=1e-8) for probability in probabilities),
        )
    )


def test_conversion_probabilities_match_markov_chain_solution(spark, either_path):
    rng = Random(1)
    journeys = [
        (rng.choices("ABCDEFG", k=rng.randint(1, 4)), rng.random() < 0.3)
        for _ in range(60)
    ]
    journeys.append(("XYXY", False))
    probabilities = collect_sorted(
        journey_conversion_chance(create_journey_tables(spark, journeys))
    )
    assert probabilities == reference_conversion_probabilities(journeys)
    assert [row[-1] for row in probabilities[-2:]] == [0.0, 0.0]


def test_converges_on_low_exit_probability_cycle_and_long_path(spark):
    path = [f"step{n}" for n in range(20)]
    journeys = [("AB" * 2000, True), ("BA" * 1000, False), ("CA", False), (path, True)]
    probabilities = journey_conversion_chance(create_journey_tables(spark, journeys))
    assert sorted(collect_tuples(probabilities)) == reference_conversion_probabilities(
        journeys
    )
