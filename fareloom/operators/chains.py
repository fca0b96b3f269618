"""List ranking by pointer doubling: compute each node's position in chains of any length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from fareloom.workspace import materialize_partitioned


def compute_chain_positions(links: DataFrame) -> DataFrame:
    """Return each linked node's ``id``, its chain's ``head`` and the distance to it in ``steps``.

    ``links`` should be materialized. Each row holds an ``id`` and its predecessor ``previous``, and
    both columns must be unique. Head nodes have no link and are omitted from the output.

    Each iteration doubles the pointer distance of the unresolved nodes. A resolved node that no
    other node points to has no successor at that distance, so it is pruned from later iterations.
    Each iteration therefore shuffles only a few rows per node that was unresolved in the previous
    one, regardless of how many are already resolved.
    """
    columns = ["id", "head", "steps", "done"]
    is_done = col("done")
    pending_df = links.select("id", "previous", lit(1).cast("long"), lit(False)).toDF(
        *columns
    )
    pointers_df = pending_df
    resolved_dfs = []
    stride = 1
    while True:
        lookup_df = pointers_df.toDF("via", "head", "steps", "done")
        jump_df = pending_df.select("id", col("head").alias("via")).join(
            lookup_df, "via", "left"
        )
        jump_df = jump_df.select(
            "id",
            coalesce("head", "via").alias("head"),
            (zeroifnull("steps") + stride).alias("steps"),
            coalesce(is_done, lit(True)).alias("done"),
            when(is_done, col("via")).alias("via"),
        )
        jump_df = materialize_partitioned(jump_df, "done", compression="zstd")
        resolved_dfs.append(jump_df.filter(is_done).select("id", "head", "steps"))
        pending_df = jump_df.filter(~is_done)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        # Each row yields a pointer for its own node and, if set, for the resolved ``via`` node,
        # which is one stride closer to the head.
        nodes_df = jump_df.unpivot(
            ["head", "steps", "done"], ["id", "via"], "role", "node"
        )
        steps = col("steps") - when(col("role") == "via", stride).otherwise(0)
        pointers_df = nodes_df.dropna(subset="node").select(
            "node", "head", steps, is_done
        )
        stride = 2 * stride
