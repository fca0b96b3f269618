"""All-pairs shortest paths, computed by extending the paths improved in the last iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftright

from fareloom.workspace import materialize

# Cost and hop count are packed into one integer, so min() picks the lowest cost, then fewest hops.
HOP_BITS = 24


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return (source, target, cost, hops) for each pair of distinct nodes connected by a path.

    ``edges_df`` must contain distinct (source, target, cost) edges with positive integer costs. It
    is read once per hop, so materialize it first. There is no limit on the number of hops.
    """
    edge_length = shiftleft(col("cost").cast("long"), HOP_BITS) + 1
    paths_df = edges_df.select("source", "target", edge_length.alias("length"))
    next_edges_df = paths_df.toDF("target", "next_target", "next_length")
    hops = col("length").bitwiseAND(2**HOP_BITS - 1)
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism

    hop_count = 1
    while not (frontier_df := paths_df.filter(hops == hop_count)).isEmpty():
        # The join fans out, so repartition the small frontier across all cores first.
        extended_df = (
            frontier_df.repartition(num_partitions, "source")
            .join(next_edges_df, "target")
            .filter(col("next_target") != col("source"))
            .select("source", "next_target", col("length") + col("next_length"))
        )
        by_pair = paths_df.union(extended_df).groupBy("source", "target")
        paths_df = materialize(by_pair.agg(F.min("length").alias("length")))
        hop_count += 1
    return paths_df.select(
        "source",
        "target",
        shiftright("length", HOP_BITS).alias("cost"),
        hops.cast("int").alias("hops"),
    )
