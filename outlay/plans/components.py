"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from outlay.plans.checkpoints import materialize_as_table
from outlay.plans.joins import join_on


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(a, b)``.

    Each iteration merges every node into a nearby leader, leaving a much smaller graph of leaders.
    Leaders are chosen by a hash that is reseeded each iteration, so even a long chain converges in
    a logarithmic number of iterations. All IDs are longs, and a component takes the ID of one of
    its nodes.
    """
    edges_df = materialize_as_table(edges_df.select("a", "b").distinct())
    leader_mappings = []
    while not leader_mappings or not edges_df.isEmpty():
        leaders_df = materialize_as_table(
            _choose_leaders(edges_df, seed=len(leader_mappings))
        )
        edges_df = materialize_as_table(_contract_edges(edges_df, leaders_df))
        leader_mappings.append(leaders_df)

    components_df = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders_df in reversed(leader_mappings):
        leader_components_df = components_df.withColumnRenamed("node", "leader")
        components_df = join_on(
            leaders_df, leader_components_df, ["leader"], "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the node with the lowest hash within two hops.

    Two hops contract a star graph, typical of a name and its misspellings, in one iteration.
    """

    def min_by_hash(node_col: str) -> Column:
        return min_by(node_col, xxhash64(lit(seed), node_col)).alias("leader")

    adjacency_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    one_hop_df = adjacency_df.groupBy("neighbour").agg(min_by_hash("node"))
    return (
        join_on(adjacency_df, one_hop_df, ["neighbour"])
        .groupBy("node")
        .agg(min_by_hash("leader"))
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = join_on(
            edges_df, leaders_df.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return (
        edges_df.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
