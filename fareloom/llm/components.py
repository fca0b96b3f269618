"""Connected components: in-memory union-find for small graphs, distributed for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fareloom.llm.corpus import join_aggregate, stored


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each node to its component's minimum node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node; the root is its component's minimum node.

    ``input_edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. This converges in a logarithmic number of
    iterations in practice, never increases the edge count and never collects an adjacency list.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = stored(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("edges")
    )
    return degrees.filter((col("upper") == 1) & (col("edges") > 1)).isEmpty()
