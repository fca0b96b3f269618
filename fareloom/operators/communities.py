"""Community detection with a parallel version of the Louvain method (Blondel et al., 2008).

The algorithm alternates between moving nodes to their best neighbouring community and merging
communities, until neither improves modularity. Simultaneous moves can conflict, so each iteration
moves nodes only to larger or only to smaller communities, which prevents swaps. An iteration is
accepted only if modularity increases; otherwise it is retried with fewer nodes, down to the single
node with the highest gain.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.columns import stack, sum_columns
from fareloom.workspace import materialize

# A modularity increase below this threshold is floating-point noise.
EPSILON = 1e-12


class _CommunityState(NamedTuple):
    """Each node's community and best move, plus the highest-gain direction and its best node."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    upward: bool
    best_node: int


def find_communities(edges_df: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Return (node, degree, community, modularity) for undirected edges (source, target, weight).

    Each community is labelled with its smallest node id. No single node move or merge of two
    communities would increase modularity by more than ``tolerance``. The result is deterministic.
    """
    adjacency_df = _build_adjacency(
        edges_df.union(edges_df.select("target", "source", "weight"))
    )
    total_degree = adjacency_df.agg(F.sum("weight")).first()[0]
    membership_df = _init_singleton_communities(adjacency_df)
    if total_degree is None:
        return membership_df.withColumn("modularity", lit(0.0))

    while True:
        node_state = _move_nodes(adjacency_df, membership_df, total_degree, tolerance)
        coarse_df = _aggregate_community_edges(adjacency_df, node_state.nodes)
        merged_state = _move_nodes(
            coarse_df, _init_singleton_communities(coarse_df), total_degree, tolerance
        )
        if merged_state.modularity <= node_state.modularity + EPSILON:
            break
        merge_map_df = merged_state.nodes.select("node", "community").toDF(
            "community", "merged"
        )
        membership_df = node_state.nodes.join(merge_map_df, "community").select(
            "node", "degree", "merged"
        )
        membership_df = materialize(
            membership_df.withColumnRenamed("merged", "community")
        )

    labels_df = node_state.nodes.groupBy("community").agg(F.min("node").alias("name"))
    labelled_df = node_state.nodes.join(labels_df, "community").select(
        "node", "degree", "name"
    )
    return labelled_df.toDF(*membership_df.columns).withColumn(
        "modularity", lit(node_state.modularity)
    )


def _move_nodes(
    adjacency_df: DataFrame,
    membership_df: DataFrame,
    total_degree: int,
    tolerance: float,
) -> _CommunityState:
    state = _evaluate_communities(adjacency_df, membership_df, total_degree)
    iterations, sample_modulus = count(), 1
    while state.total_gain > tolerance:
        is_sampled = (
            pmod(xxhash64("node", lit(next(iterations))), lit(sample_modulus)) == 0
        )
        is_eligible = is_sampled | (col("node") == state.best_node)
        should_move = is_eligible & (col("upward") == state.upward) & (col("gain") > 0)
        community = (
            when(should_move, col("best"))
            .otherwise(col("community"))
            .alias("community")
        )
        candidate = _evaluate_communities(
            adjacency_df, state.nodes.select("node", "degree", community), total_degree
        )
        if candidate.modularity > state.modularity + EPSILON:
            state = candidate
            sample_modulus = max(sample_modulus // 2, 1)
        else:
            sample_modulus *= 2
    return state


def _evaluate_communities(
    adjacency_df: DataFrame, membership_df: DataFrame, total_degree: int
) -> _CommunityState:
    is_current = col("at_home")
    degree_fraction = col("degree") / total_degree
    other_volume = col("volume") - when(is_current, col("degree")).otherwise(0)
    # Modularity gain from placing the node in a community, relative to leaving it as a singleton.
    delta_q = 2 * (col("tie") - degree_fraction * other_volume) / total_degree
    current_delta_q = F.max(when(is_current, delta_q))
    current_community = F.max(when(is_current, struct("volume", "community")))
    best_community = max_by(struct("volume", "community"), struct(delta_q, "community"))
    nodes_df = materialize(
        _candidate_communities(adjacency_df, membership_df)
        .groupBy("node", "degree")
        .agg(
            current_community["community"].alias("community"),
            best_community["community"].alias("best"),
            (best_community > current_community).alias("upward"),
            (F.max(delta_q) - current_delta_q).alias("gain"),
            (
                current_delta_q / 2
                + F.sum("loop") / total_degree
                - degree_fraction * degree_fraction
            ).alias("part"),
        )
    )
    best_node = F.max(struct("gain", "node"))["node"].alias("best_node")
    directions = (
        nodes_df.groupBy("upward")
        .agg(*sum_columns(["part", "gain"]), best_node)
        .collect()
    )
    modularity = sum(row.part for row in directions)
    total_gain = sum(row.gain for row in directions)
    best_direction = max(directions, key=lambda row: (round(row.gain, 9), row.upward))
    return _CommunityState(
        nodes_df,
        modularity,
        total_gain,
        best_direction.upward,
        best_direction.best_node,
    )


def _candidate_communities(
    adjacency_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Return each node's edge weight (``tie``) to its own and its neighbours' communities.

    ``volume`` is the total degree of the community.
    """
    volumes_df = membership_df.groupBy("community").agg(F.sum("degree").alias("volume"))
    with_volume_df = membership_df.join(volumes_df, "community")
    neighbours_df = with_volume_df.select(
        col("node").alias("neighbour"), "community", "volume"
    )
    is_self_loop = col("node") == col("neighbour")
    return (
        adjacency_df.join(neighbours_df, "neighbour")
        .groupBy("node", "degree", "community", "volume")
        .agg(
            bool_or(is_self_loop).alias("at_home"),
            F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("tie"),
            F.sum(when(is_self_loop, col("weight"))).alias("loop"),
        )
    )


def _init_singleton_communities(adjacency_df: DataFrame) -> DataFrame:
    self_loops_df = adjacency_df.filter(col("node") == col("neighbour"))
    return self_loops_df.select("node", "degree", col("node").alias("community"))


def _aggregate_community_edges(
    adjacency_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    source_df = membership_df.select("node", "community")
    target_df = source_df.toDF("neighbour", "other")
    joined_df = adjacency_df.join(source_df, "node").join(target_df, "neighbour")
    return _build_adjacency(joined_df.select("community", "other", "weight"))


def _build_adjacency(edges_df: DataFrame) -> DataFrame:
    """Materialize one (node, neighbour, weight, degree) row per node pair.

    Every node gets a self-loop, with zero weight if it had none.
    """
    node, neighbour, weight = map(col, edges_df.columns)
    with_self_loops = stack(
        {"node": node, "neighbour": neighbour, "weight": weight},
        {"node": node, "neighbour": node, "weight": weight * 0},
    )
    by_pair = edges_df.select(with_self_loops).groupBy("node", "neighbour")
    pairs_df = materialize(by_pair.agg(F.sum("weight").alias("weight")))
    degrees_df = pairs_df.groupBy("node").agg(F.sum("weight").alias("degree"))
    return materialize(pairs_df.join(degrees_df, "node"))
