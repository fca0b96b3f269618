"""FIFO matching of supplies to demands, without a sequential scan of any key.

Each demand takes the oldest unexpired supply, which maximizes the number of matches. The number of
supplies consumed after a demand is the previous number plus one, clamped between the expired and
arrived counts. Clamps compose into a single clamp, so blocks can be processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fareloom.functions import clock
from fareloom.operators.running import sample_range_bounds, with_preceding_aggregates
from fareloom.workspace import materialize, materialize_partitioned

# Tie-break order for equal timestamps: arrivals sort before demands, and expiries after them.
EVENT_TYPES = ("arrivals", "demands", "expiries")
UNBOUNDED = 1 << 62


def match_fifo(
    supplies_df: DataFrame,
    demands_df: DataFrame,
    patience_seconds: int,
    block_rows: int = 128,
) -> DataFrame:
    """Return a maximum matching of (supply_id, demand_id) pairs from two (key, time, id) tables.

    A demand can match a supply with the same key that arrived 0 to ``patience_seconds`` earlier.
    """
    events_df = _build_numbered_events(supplies_df, demands_df, patience_seconds)
    numbered_df = materialize_partitioned(events_df, "is_demand", compression="zstd")
    demand_index = col("turn")
    arrival_count = col("arrivals")
    expiry_count = col("expiries")
    demand_events_df = numbered_df.filter("is_demand").withColumnRenamed(
        "demands", "turn"
    )
    # Subtracting the demand index from the consumed count reduces each step to a pure clamp.
    demand_events_df = demand_events_df.withColumns(
        {"low": expiry_count - demand_index, "high": arrival_count - demand_index - 1}
    )
    supply_offset = greatest("before", "low")
    matched_df = (
        _with_clamped_prefix_scan(
            demand_events_df.select("key", "turn", "low", "high", "id"), block_rows
        )
        .filter(supply_offset <= col("high"))
        .select(
            "key",
            (supply_offset + demand_index).alias("arrivals"),
            col("id").alias("demand_id"),
        )
    )
    supply_events_df = numbered_df.filter(~col("is_demand")).withColumnRenamed(
        "id", "supply_id"
    )
    return supply_events_df.join(matched_df, ["key", "arrivals"]).select(
        "supply_id", "demand_id"
    )


def _build_numbered_events(
    supplies_df: DataFrame, demands_df: DataFrame, patience_seconds: int
) -> DataFrame:
    """Return arrival and demand events, each with the count of preceding arrivals for its key.

    Demand events also get the counts of preceding demands and expiries.
    """

    def build_event(event_type: str, delay_seconds: int = 0) -> Column:
        event_time = (col("time") + clock.interval_seconds(delay_seconds)).alias("time")
        return struct(
            event_time, lit(EVENT_TYPES.index(event_type)).alias("kind"), "id"
        )

    supply_events = explode(
        array(build_event("arrivals"), build_event("expiries", patience_seconds))
    )
    events_df = supplies_df.select("key", supply_events.alias("event"))
    events_df = events_df.union(demands_df.select("key", build_event("demands")))
    type_flags = {
        name: col("event.kind") == index for index, name in enumerate(EVENT_TYPES)
    }
    events_df = events_df.withColumns(
        {name: flag.cast("int") for name, flag in type_flags.items()}
    )
    bounds = sample_range_bounds(demands_df, build_event("demands"))
    counts_df = with_preceding_aggregates(
        events_df, ["key"], "event", bounds, **dict.fromkeys(EVENT_TYPES, F.sum)
    )
    is_demand = type_flags["demands"]
    arrival_count, *other_counts = (
        zeroifnull(f"preceding_{name}") for name in EVENT_TYPES
    )
    numbered_df = counts_df.filter(~type_flags["expiries"]).select(
        "key",
        "event.id",
        is_demand,
        arrival_count,
        *(when(is_demand, n) for n in other_counts),
    )
    return numbered_df.toDF("key", "id", "is_demand", *EVENT_TYPES)


def _with_clamped_prefix_scan(
    clamps_df: DataFrame, block_rows: int, max_steps: int | None = None
) -> DataFrame:
    """Add ``before``, an exclusive prefix scan of each key's clamps in ``turn`` order.

    The scan starts at 0, and each step applies the lower bound ``low`` and then the upper bound
    ``high``. If ``max_steps``, the maximum row count per key, is not given, the recursion depth is
    derived from the small per-block table.
    """

    def apply_clamp(value: Column, step: Column) -> Column:
        return least(greatest(value, step.low), step.high)

    def group_into_blocks(*fields: str) -> DataFrame:
        steps = sort_array(collect_list(struct("turn", *fields))).alias("steps")
        return clamps_df.groupBy(
            "key", floor(col("turn") / block_rows).alias("block")
        ).agg(steps)

    blocks_df = group_into_blocks(*clamps_df.drop("key", "turn").columns)
    if max_steps is not None and max_steps <= block_rows:
        blocks_df = blocks_df.withColumn("before", lit(0).cast("long"))
    else:
        low, high = (
            aggregate("steps", lit(bound), apply_clamp)
            for bound in (-UNBOUNDED, UNBOUNDED)
        )
        block_clamps_df = group_into_blocks("low", "high").select(
            "key", "block", low, high
        )
        block_clamps_df = materialize(
            block_clamps_df.toDF("key", "turn", "low", "high")
        )
        if max_steps is None:
            block_count = (block_clamps_df.agg(F.max("turn")).first()[0] or 0) + 1
        else:
            block_count = -(-max_steps // block_rows)
        block_prefixes_df = _with_clamped_prefix_scan(
            block_clamps_df, block_rows, block_count
        )
        blocks_df = blocks_df.join(
            block_prefixes_df.withColumnRenamed("turn", "block"), ["key", "block"]
        )
    prefixes = aggregate(
        "steps",
        array("before").cast("array<long>"),
        lambda acc, step: array_append(acc, apply_clamp(element_at(acc, -1), step)),
    )
    zipped = arrays_zip("steps", F.slice(prefixes, 1, size("steps")).alias("before"))
    exploded_df = blocks_df.select("key", inline(zipped).alias("step", "before"))
    return exploded_df.select("key", "step.*", "before")
