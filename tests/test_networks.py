"""Tests for connected components of linked customers, risk propagation and outlier-trimmed baselines."""

import re
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.operators import networks
from ledgerwatch.operators.baselines import trimmed_baselines
from ledgerwatch.operators.networks import (
    connected_components,
    linked_groups,
    propagate_risk,
)
from ledgerwatch.schemas import CASE_VERSION, LONG, record
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import time_after_start, create_df, txn


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = Random(1).sample(range(400), 400)
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    pairs = [*zip(chain, chain[1:]), *star, (2001, 2000), (3000, 3000)]
    edges = create_df(
        spark,
        [{"one": src, "other": dst} for src, dst in pairs],
        record(one=LONG, other=LONG),
    )
    members = connected_components(edges).toArrow().to_pandas()
    components = sorted(
        sorted(nodes) for _, nodes in members.groupby("component")["node"]
    )
    assert components == [list(range(400)), list(range(1000, 1300)), [2000, 2001]]


def test_plan_size_estimates_do_not_compound_across_iterations(spark, capsys):
    connected_components(spark.range(60).selectExpr("id", "id + 1")).explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert max(map(int, exponents), default=0) < 50


def test_link_requires_high_amounts_at_same_merchant_in_same_clock_hour(spark):
    visits = [
        ("b", 2e8, 0, "shop"),
        ("c", 2e8, 59, "shop"),
        ("next hour", 2e8, 60, "shop"),
        ("small", 1e8, 1, "shop"),
        ("c", 2e8, 500, "stall"),
        ("a", 2e8, 501, "stall"),
        ("nowhere", 2e8, 0, " "),
        ("nowhere too", 2e8, 0, " "),
    ]
    records = [
        txn(amount, time_after_start(minutes=minute), customer, merchant=merchant)
        for customer, amount, minute, merchant in visits
    ]
    assert_rows_equal(
        linked_groups(create_df(spark, records * 2)),
        [(member, "a", 3) for member in "abc"],
    )


def test_risk_propagation_single_iteration(spark):
    edges = [
        ("crook", "shared"),
        ("crook", "shared"),
        ("near", "shared"),
        ("near", "own"),
        ("far", "apart"),
    ]
    versions = [
        {
            "case_id": 1,
            "version_no": 1,
            "account_id": "crook",
            "investigation_status": "CONFIRMED",
        },
        {
            "case_id": 2,
            "version_no": 1,
            "account_id": "far",
            "investigation_status": "CONFIRMED",
        },
        {
            "case_id": 2,
            "version_no": 2,
            "account_id": "far",
            "investigation_status": "DISMISSED",
        },
    ]
    transactions = create_df(
        spark,
        [txn(customer=customer, merchant=merchant) for customer, merchant in edges],
    )
    assert_rows_equal(
        propagate_risk(transactions, create_df(spark, versions, CASE_VERSION), steps=1),
        [
            ("crook", True, 0.15 + 0.85 / 2),
            ("near", False, 0.85 / 4),
            ("far", False, 0.0),
        ],
    )


def assert_risk_propagation_matches_reference(spark, steps):
    rng = Random(2)
    edges = {(f"c{i}", "busy") for i in range(150)} | {
        ("c0", f"m{i}") for i in range(150)
    }
    edges |= {(f"c{rng.randrange(200)}", f"m{rng.randrange(200)}") for _ in range(300)}
    scores = seed_scores = {customer: float(customer == "c1") for customer, _ in edges}
    for _ in range(steps):
        exposure = {
            merchant: statistics.fmean(scores[c] for c, m in edges if m == merchant)
            for _, merchant in edges
        }
        means = {
            customer: statistics.fmean(exposure[m] for c, m in edges if c == customer)
            for customer in seed_scores
        }
        scores = {
            customer: 0.15 * seed_scores[customer] + 0.85 * mean
            for customer, mean in means.items()
        }
    transactions = create_df(
        spark,
        [
            txn(customer=customer, merchant=merchant)
            for customer, merchant in sorted(edges)
        ],
    )
    versions = [
        {
            "case_id": 1,
            "version_no": 1,
            "account_id": "c1",
            "investigation_status": "CONFIRMED",
        }
    ]
    result = propagate_risk(
        transactions, create_df(spark, versions, CASE_VERSION), steps
    )
    assert_rows_equal(
        result,
        [(customer, customer == "c1", score) for customer, score in scores.items()],
    )


def test_risk_propagation_iterations_shuffle_only_on_node_id(
    spark, as_if_huge, monkeypatch
):
    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    plans = []
    monkeypatch.setattr(networks, "checkpointed", checkpoint_spy)
    assert_risk_propagation_matches_reference(spark, steps=4)
    assert set(re.findall(r"hashpartitioning\((\w+)", plans[-1])) == {"node"}


def test_risk_propagation_handles_hash_collisions(spark, monkeypatch):
    node_id = networks._node
    monkeypatch.setattr(
        networks,
        "_node",
        lambda name, seed: node_id(name, seed) if seed else F.xxhash64(name) % 5,
    )
    assert_risk_propagation_matches_reference(spark, steps=1)


@pytest.mark.parametrize("is_hot", [False, True])
def test_outlier_trimming_stops_at_max_passes(spark, request, is_hot):
    if is_hot:
        request.getfixturevalue("as_if_huge")
    # Each outlier masks the next smaller one, so every pass drops exactly one.
    amounts = [1.0, 2.0] * 20 + [100.0**power for power in range(1, 6)]
    result = trimmed_baselines(create_df(spark, map(txn, amounts)), max_passes=3)
    retained_amounts = amounts[:-3]
    assert_rows_equal(
        result,
        [
            (
                "c1",
                42,
                3,
                statistics.mean(retained_amounts),
                statistics.stdev(retained_amounts),
            )
        ],
    )
