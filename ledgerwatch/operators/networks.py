"""Fraud ring detection and risk propagation on the customer-merchant graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed, scratch_folder
from ledgerwatch.functions.fields import is_blank
from ledgerwatch.functions.times import start_of_hour
from ledgerwatch.operators.cases import confirmed_customers
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.rules import is_high_amount
from ledgerwatch.operators.skew import HotKeys, sample_for_skew
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

_STEPS_PER_CHECKPOINT = 2


def linked_groups(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Group customers transitively linked by high-amount transactions at the same merchant and clock hour."""
    high_amount_txns = filter_usable(records).where(
        is_high_amount(limits) & ~is_blank("merchant")
    )
    visits = high_amount_txns.select(
        "merchant", start_of_hour("txn_time").alias("hour"), "customer_id"
    )
    visits = checkpointed(visits.distinct())
    # Linking each customer to the merchant-hour's lowest ID gives the same components as linking all pairs.
    merchant_hours = visits.groupBy("merchant", "hour").agg(
        F.min("customer_id").alias("first_id"), (F.count("*") > 1).alias("is_shared")
    )
    edges = LookupTable(merchant_hours.where("is_shared"), "merchant", "hour").attach(
        visits
    )
    members = connected_components(edges.select("customer_id", "first_id"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labelled_members = LookupTable(groups, "component").attach(members)
    return labelled_members.select(
        F.col("node").alias("customer_id"), "group_id", "group_size"
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash. The graph shrinks by a constant factor per iteration, so even a long chain
    converges in a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    with scratch_folder(pairs.sparkSession, "components").staging() as staging_dir:
        edges = _materialize_symmetric_edges(
            pairs.toDF("node", "peer"), staging_dir / "0"
        )
        while not edges.isEmpty():
            mapping, contracted_edges = _contract_edges(edges, seed=len(mappings))
            mappings.append(mapping)
            edges = _materialize_symmetric_edges(
                contracted_edges, staging_dir / str(len(mappings))
            )
    labels = mappings.pop() if mappings else pairs.limit(0).toDF("node", "component")
    for prev_mapping in reversed(mappings):
        joined = LookupTable(labels.toDF("component", "final"), "component").attach(
            prev_mapping, "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return checkpointed(labels)


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step, returning the node-to-component mapping and the edges between components."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("id"))
        for name in edges.columns
    ]
    mapping = LookupTable(
        edges.groupBy("node").agg(F.min(F.least(*endpoints))["id"].alias("component")),
        "node",
    )
    # Edges are symmetric, so both endpoint columns have the same hot keys and can share a sample.
    skew_sample = sample_for_skew(edges)
    for _ in range(2):
        edges = (
            mapping.attach(edges, probed=skew_sample)
            .select("peer", "component")
            .toDF("node", "peer")
        )
    return mapping.table, edges


def _materialize_symmetric_edges(edges: DataFrame, folder: Folder) -> DataFrame:
    """Write distinct edges in both directions to ``folder``, excluding self-loops, and read them back.

    A checkpoint would retain Spark's size estimate. Each iteration's joins cube that estimate,
    so after a dozen iterations the planner spends minutes on big-integer arithmetic.
    """
    reverse_edge = F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))
    non_loops = edges.where(F.col("node") != F.col("peer"))
    non_loops.select(
        F.inline(F.array(F.struct("node", "peer"), reverse_edge))
    ).distinct().write.parquet(folder.path)
    return folder.spark.read.schema(edges.schema).parquet(folder.path)


def propagate_risk(
    records: DataFrame, case_versions: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from customers with confirmed fraud to customers who use the same merchants.

    In each step, a merchant's score is the mean of its customers' scores. A customer's score is then
    ``damping`` times their merchants' mean, plus ``1 - damping`` if they have confirmed fraud.
    """
    edges = (
        filter_usable(records)
        .where(~is_blank("merchant"))
        .select("customer_id", "merchant")
    )
    customers, merchants = _build_adjacency_lists(checkpointed(edges.distinct()))
    confirmed = confirmed_customers(case_versions).withColumn("base", F.lit(1.0))
    base_score = F.col("base")
    customers = checkpointed(
        customers.join(confirmed, "customer_id", "left").fillna({"base": 0.0})
    )
    customer_scores = customers.withColumn("risk_score", base_score)
    for step in range(1, steps + 1):
        merchant_scores = merchants.hint("merge").join(
            _average_over_neighbours(customer_scores, "risk_score"), "node"
        )
        neighbour_means = _average_over_neighbours(merchant_scores, "mean")
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            neighbour_means = checkpointed(neighbour_means)
        score = (1 - damping) * base_score + damping * F.col("mean")
        customer_scores = (
            customers.hint("merge")
            .join(neighbour_means, "node")
            .withColumn("risk_score", score)
        )
    return customer_scores.select(
        "customer_id", (base_score > 0).alias("is_confirmed"), "risk_score"
    ).distinct()


def _build_adjacency_lists(edges: DataFrame) -> list[DataFrame]:
    """Build adjacency lists (name, numeric ``node`` ID and ``peers`` IDs) for each side of a bipartite graph.

    Each step then joins one row per node instead of one per edge and avoids strings. High-degree nodes span
    multiple rows. IDs are hashes of the names, recomputed with a new seed in the rare case of a collision.
    """
    hot_keys = {
        name: HotKeys.find(sample_for_skew(edges), name) for name in edges.columns
    }
    for seed in count():
        adjacency_lists = []
        for name, peer_name in (edges.columns, reversed(edges.columns)):
            peers = edges.select(name, _node(peer_name, seed).alias("peer"))
            adjacency = hot_keys[name].aggregate_parts(
                peers, F.collect_list("peer").alias("peers")
            )
            adjacency_lists.append(
                checkpointed(adjacency.withColumn("node", _node(name, seed)))
            )
        if not any(map(_has_node_id_collision, adjacency_lists)):
            return adjacency_lists


def _has_node_id_collision(lists: DataFrame) -> bool:
    nodes = lists.drop("peers").repartition("node").distinct()
    return not nodes.groupBy("node").count().where(F.col("count") > 1).isEmpty()


def _node(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), name)


def _average_over_neighbours(nodes: DataFrame, value: str) -> DataFrame:
    """Compute the ``mean`` of ``value`` over the neighbours of each ``node`` on the other side of the graph."""
    return (
        nodes.select(F.explode("peers").alias("node"), value)
        .groupBy("node")
        .agg(F.avg(value).alias("mean"))
    )
