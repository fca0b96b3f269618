"""Weighted PageRank using iterative joins, accelerated by reduced rank extrapolation (Sidi, 2008).

Teleportation, including from dangling nodes, is uniform over all nodes. Ranks are therefore
proportional to the visit counts obtained when one new random walker starts at each node in every
iteration, so no iteration needs a global aggregate. This allows several iterations to run in one
query, after which their results are extrapolated towards the fixed point.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, when

from fareloom.functions.columns import stack, sum_columns
from fareloom.workspace import materialize

# Columns holding a node's visit count at the start of a query and after each of its iterations.
ITERATION_COLUMNS = tuple(f"visits_{step}" for step in range(9))


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return (node, weight_out, weight_in, rank) for distinct edges (source, target, weight).

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node,
    it teleports to a random node. The L1 error of the ranks is less than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges_df = materialize(edges_df)
    nodes_df = _aggregate_node_weights(edges_df)
    if edges_df.isEmpty():
        return nodes_df.withColumn("rank", lit(0.0))

    transitions_df = materialize(_build_transitions(edges_df, nodes_df))
    initial_df = nodes_df.select("node", lit(1 / (1 - damping)))
    best_residual = math.inf
    while True:
        iterates_df = materialize(
            _run_power_iterations(initial_df, transitions_df, damping)
        )
        estimate, total, residual = _extrapolate(iterates_df)
        if 2 * residual / total * damping / (1 - damping) < tolerance:
            return nodes_df.join(
                iterates_df.select("node", (estimate / total).alias("rank")), "node"
            )
        # Power iteration always converges, so fall back to it when extrapolation does not help.
        use_estimate = residual < damping * best_residual
        initial_df = iterates_df.select(
            "node", estimate if use_estimate else ITERATION_COLUMNS[-1]
        )
        best_residual = residual if use_estimate else best_residual


def _aggregate_node_weights(edges_df: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    endpoints = stack(
        {"node": col("source"), "weight_out": col("weight"), "weight_in": zero},
        {"node": col("target"), "weight_out": zero, "weight_in": col("weight")},
    )
    return (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(*sum_columns(["weight_out", "weight_in"]))
    )


def _build_transitions(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each edge's transition probability, plus a zero-probability self-loop per node."""
    joined_df = edges_df.withColumnRenamed("source", "node").join(nodes_df, "node")
    return joined_df.select(
        "node", "target", (col("weight") / col("weight_out")).alias("share")
    ).union(nodes_df.select("node", "node", lit(0.0)))


def _run_power_iterations(
    initial_df: DataFrame, transitions_df: DataFrame, damping: float
) -> DataFrame:
    """Compute ``ITERATION_COLUMNS`` per node, using self-loops to carry earlier values forward."""
    iterates_df = initial_df.toDF("node", ITERATION_COLUMNS[0])
    is_self_loop = col("node") == col("target")
    history = []
    for current_col, next_col in pairwise(ITERATION_COLUMNS):
        history.append(F.max(when(is_self_loop, col(current_col))).alias(current_col))
        next_visits = (1 + damping * F.sum(col(current_col) * col("share"))).alias(
            next_col
        )
        # Each iteration's output is partitioned by node, so a hash join needs no extra shuffle.
        contributions_df = transitions_df.join(iterates_df.hint("shuffle_hash"), "node")
        iterates_df = (
            contributions_df.groupBy("target")
            .agg(*history, next_visits)
            .withColumnRenamed("target", "node")
        )
    return iterates_df


def _extrapolate(iterates_df: DataFrame) -> tuple[Column, float, float]:
    """Return the minimum-residual combination of the iterates, its sum, and a residual bound."""
    deltas = [f"({after} - {before})" for before, after in pairwise(ITERATION_COLUMNS)]
    node_count, totals, dot_products = iterates_df.agg(
        count("*"),
        array(*map(F.sum, ITERATION_COLUMNS[1:])),
        array(*(expr(f"sum({left} * {right})") for left in deltas for right in deltas)),
    ).first()
    gram = np.reshape(dot_products, (len(deltas), -1))
    # Successive deltas are nearly collinear; ridge regularization keeps the weights stable.
    weights = np.linalg.solve(
        gram + np.diag(1e-12 * gram.diagonal() + 1e-60), np.ones(len(deltas))
    )
    residual = math.sqrt(node_count / weights.sum())
    weights /= weights.sum()
    estimate = sum(
        col(name) * float(weight)
        for name, weight in zip(ITERATION_COLUMNS[1:], weights, strict=True)
    )
    return estimate, float(weights @ totals), residual
