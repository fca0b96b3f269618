"""Tests comparing operators with plain Python on skewed data (one key holds a third of the rows)."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from fareloom.operators.additive_model import AdditiveModel
from fareloom.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, join_back
from fareloom.operators.percentiles import discrete_percentiles, continuous_percentiles
from fareloom.operators.pooling import smooth_with_group_prior
from fareloom.operators.ranking import sort_with_salt, top_k_per_group
from fareloom.operators.running import sample_range_bounds, with_preceding_aggregates
from fareloom.operators.sampling import sample_by_stratum
from fareloom.session import temporary_settings
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

KEYS = random.Random(1).choices([0] * 10 + [None, *range(1, 20)], k=900)
PERCENTS = [1, 50, 90, 100]


@pytest.fixture(autouse=True)
def large_scale_plans(spark):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield


def create_keyed_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table({"key": KEYS, **columns}))


def group_by_key(values):
    groups = defaultdict(list)
    for key, value in zip(KEYS, values, strict=True):
        groups[key].append(value)
    return groups


def expected_percentiles(values):
    return [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in PERCENTS),
        )
        for key, group in group_by_key(values).items()
    ]


def test_running_totals_carry_across_range_partitions(spark):
    amounts = random.Random(2).choices(range(-9, 10), k=len(KEYS))
    df = create_keyed_dataframe(spark, step=range(len(KEYS)), amount=amounts)
    running_df = with_preceding_aggregates(
        df, ["key"], "step", sample_range_bounds(df, "step"), amount=F.sum
    )

    steps_by_key = group_by_key(range(len(KEYS)))
    expected = [
        row
        for key, group in group_by_key(amounts).items()
        for row in zip(steps_by_key[key], [None, *accumulate(group[:-1])], strict=True)
    ]
    assert_same_rows(collect_rows(running_df, "step", "preceding_amount"), expected)


def test_running_totals_spread_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("key")
    df = spark.range(30_000).select(key, "id", lit(1).alias("one"))
    running_df = with_preceding_aggregates(
        df, ["key"], "id", sample_range_bounds(df, "id"), one=F.sum
    )
    hot_key_df = running_df.filter("key < 0")
    partition_ids, totals = zip(
        *collect_rows(hot_key_df.select(spark_partition_id(), "preceding_one")),
        strict=True,
    )
    assert max(Counter(partition_ids).values()) < 4_000
    assert set(totals) == {None, *range(1, 10_000)}


def test_discrete_percentiles_are_exact(spark):
    values = random.Random(3).choices(range(25), k=len(KEYS))
    percentiles_df = discrete_percentiles(
        create_keyed_dataframe(spark, value=values), ["key"], "value", PERCENTS
    )
    assert_same_rows(collect_rows(percentiles_df), expected_percentiles(values))


def test_continuous_percentiles_are_exact_inside_and_outside_bucket_range(spark):
    rng = random.Random(4)
    scales = [1e-3, 1, 1, 1e6, 1.7e308]
    values = [rng.uniform(-1, 1) * rng.choice(scales) for _ in KEYS]
    df = create_keyed_dataframe(spark, value=values)
    percentiles_df = continuous_percentiles(
        df, ["key"], "value", PERCENTS, step=0.01, cells=50
    )
    assert_same_rows(collect_rows(percentiles_df), expected_percentiles(values))


def test_top_k_per_group_keeps_ties(spark):
    values = random.Random(5).choices(range(30), k=len(KEYS))
    ranked = [
        (key, value, 1 + sum(other > value for other in group))
        for key, group in group_by_key(values).items()
        for value in group
    ]
    top_df = top_k_per_group(
        create_keyed_dataframe(spark, value=values), ["key"], "value", 3, "rank"
    )
    assert_same_rows(collect_rows(top_df), [row for row in ranked if row[2] <= 3])


def test_stratified_sample_selects_lowest_random_keys_across_buckets(spark):
    rng = random.Random(6)
    random_keys = [rng.random() for _ in KEYS]
    sampled_df = sample_by_stratum(
        create_keyed_dataframe(spark, ticket=random_keys),
        ["key"],
        lambda size: ceil(size / 5),
        rows_per_cell=4,
    )
    expected = [
        (key, random_key)
        for key, group in group_by_key(random_keys).items()
        for random_key in sorted(group)[: math.ceil(len(group) / 5)]
    ]
    assert_same_rows(collect_rows(sampled_df, "key", "ticket"), expected)


def test_salted_sort_spreads_equal_rows_across_partitions(spark):
    constant_df = spark.range(8000, numPartitions=16).select(
        (col("id") * 0).alias("value")
    )
    partition_sizes = Counter(
        collect_rows(
            sort_with_salt(constant_df, desc("value")).select(spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) <= 2000


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("100", False)])
def test_join_back_broadcasts_aggregate_only_within_limit(spark, limit, is_broadcast):
    df = create_keyed_dataframe(spark)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = join_back(df, df.groupBy("key").count(), ["key"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(collect_rows(joined_df), [(key, KEYS.count(key)) for key in KEYS])


def test_join_back_uses_skew_join_when_aggregate_cannot_be_broadcast(spark):
    key = when(col("id") % 3 == 0, None).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=8).select(key.alias("key"), xxhash64("id"))
    # Scale Spark's AQE skew join thresholds down to the size of the test data.
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_conf):
        joined_df = join_back(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_string_length_counts_toward_broadcast_limit(spark):
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(spark.range(1).select(lit("x" * 900).alias("text")))
        assert not fits_broadcast(spark.range(1).select(lit("x" * 1100).alias("text")))


def test_smoothing_shrinks_only_small_samples_toward_group_prior(spark):
    sums = {
        "peers": ["a", "a", None],
        "rows": [1000, 0, 1000],
        "total": [2000, 0, 8000],
    }
    smoothed_df = smooth_with_group_prior(
        spark.createDataFrame(pa.table(sums)), ["peers"], "rows", ["total"], 5
    )
    means = sorted(
        total / count for count, total in collect_rows(smoothed_df, "rows", "total")
    )
    assert means == pytest.approx([2, 2, 8], abs=0.02)


def test_additive_model_recovers_effects_and_ignores_unseen_categories(spark):
    sizes = [float(i % 7) for i in range(len(KEYS))]
    labels = [2 * size + (key or 0) for key, size in zip(KEYS, sizes, strict=True)]
    train_df = create_keyed_dataframe(spark, size=sizes, band=sizes, label=labels)
    model = AdditiveModel("label", ["key", "band"], ["size"], penalty=1e-6).fit(
        train_df, 0.0
    )

    scored = model.predict(train_df).toArrow()
    assert scored["prediction"].to_pylist() == pytest.approx(
        scored["label"].to_pylist(), abs=1e-3
    )
    unseen_df = model.predict(spark.sql("SELECT 99 AS key, 0.5D AS size, 0.5D AS band"))
    assert unseen_df.first().prediction == pytest.approx(
        model.intercept + model.slopes["size"] / 2
    )


@pytest.mark.parametrize("logistic", [False, True])
def test_additive_model_fits_rarest_of_over_4096_categories(spark, logistic):
    train_df = spark.range(9001).selectExpr("id div 2 AS key", "double(id = 9000) AS y")
    model = AdditiveModel("y", ["key"], [], penalty=1e-4, logistic=logistic).fit(
        train_df, 0.0
    )
    predictions = dict(
        collect_rows(model.predict(train_df.filter("key >= 4499")), "key", "prediction")
    )
    assert len(model.effects) == 4501
    assert predictions == pytest.approx({4499: 0, 4500: 1}, abs=0.05)
