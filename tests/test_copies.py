"""Tests that duplicate counts are exact and that no task aggregates all of its input rows."""

import math

from fareloom.operators.copies import count_duplicates
from fareloom.plans.quality.duplicates import deduplicate_trips
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    collect_rows,
    trip,
)


def test_deduplication_shuffles_before_aggregating(spark):
    deduplicated_df = deduplicate_trips(
        create_dataframe(spark, "trips", [trip(), trip(), trip(seconds=5)])
    )
    _, shuffle, pre_shuffle_plan = get_physical_plan(deduplicated_df).partition(
        "Exchange hashpartitioning"
    )
    assert shuffle and "Aggregate" not in pre_shuffle_plan
    assert sorted(collect_rows(deduplicated_df, "copies")) == [(1,), (2,)]


def test_partitions_scale_with_row_count_and_frequent_rows_are_preaggregated(spark):
    rare_rows = [(n, 1.5, 1 + n % 2) for n in range(4000)]
    expected = [
        *rare_rows,
        (None, None, 900),
        (1, 0.0, 600),
        (2, 0.0, 2),
        (3, math.nan, 2),
    ]
    records = [
        (key, -value if value == 0 and i % 2 else value)
        for key, value, count in expected
        for i in range(count)
    ]
    counts_df = count_duplicates(
        spark.createDataFrame(records, "key int, x double"), rows_per_task=200
    )
    assert "LeftSemi" in get_physical_plan(counts_df)
    assert_same_rows(collect_rows(counts_df), expected)
    assert max(counts_df.rdd.glom().map(len).collect()) <= 200
