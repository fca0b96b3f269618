"""Hierarchical smoothing that shrinks estimates for small groups towards their parent groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide


def smooth_with_group_prior(
    df: DataFrame,
    parent_keys: Sequence[str],
    count_col: str,
    total_cols: Sequence[str],
    prior_weight: float,
) -> DataFrame:
    """Add ``prior_weight`` pseudo-observations at the parent mean to each group's count and totals.

    Each row of ``df`` is one group. After smoothing, total / count is close to the parent mean for
    small groups and to the group's own mean for large ones. Parent groups, defined by
    ``parent_keys``, are smoothed towards the global mean in the same way. An observation therefore
    also contributes to its own group through the prior; the added ``own_weight`` column gives its
    total weight. ``df`` is read three times, so materialize it first.
    """
    global_count, *global_totals = df.agg(
        F.sum(count_col), *map(F.sum, total_cols)
    ).first()
    global_scale = try_divide(lit(prior_weight), lit(global_count))
    parent_scale = prior_weight / (F.sum(count_col) + prior_weight)
    priors_df = df.groupBy(struct(*parent_keys).alias("_peers")).agg(
        (1 + parent_scale * (1 + global_scale)).alias("own_weight"),
        *(
            (parent_scale * (F.sum(name) + global_scale * lit(total))).alias(f"_{name}")
            for name, total in zip(total_cols, global_totals, strict=True)
        ),
    )
    smoothed_totals = {name: col(name) + col(f"_{name}") for name in total_cols}
    return (
        df.join(priors_df, struct(*parent_keys) == col("_peers"))
        .withColumns({**smoothed_totals, count_col: col(count_col) + prior_weight})
        .select(*df.columns, "own_weight")
    )
