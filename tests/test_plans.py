"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from fareloom.plans.demand import ride_sharing
from fareloom.plans.lake import version_history
from fareloom.plans.lake.wide_trips import trips_with_zones
from fareloom.plans.models.anomalies import score_anomalies
from fareloom.plans.quality import update_impact
from fareloom.plans.quality.billable import billable_trips
from fareloom.plans.reports import (
    borough_revenue,
    daily_max_tip,
    long_trips,
    zone_fares,
)
from fareloom.session import temporary_settings
from fareloom.sources.tables import (
    read_table,
    read_trips,
    read_trips_for_days,
    read_zones,
)
from fareloom.sources.trip_csv import parse_trip_lines
from tests.support import LARGE_SCALE_CONF, create_dataframe, get_physical_plan, trip

SHUFFLE_PATTERN = re.compile(r"\bExchange ")


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.fixture
def trips(spark, small_source):
    return read_trips(spark, small_source)


@pytest.fixture
def zones(spark, small_source):
    return read_zones(spark, small_source)


def test_passenger_count_filter_is_pushed_down(trips):
    plan = get_physical_plan(long_trips.long_trips(trips))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(passenger_count,2\)", plan)


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (zone_fares.average_fare_by_zone, "pulocationid:int,fare_amount:double"),
        (borough_revenue.revenue_by_borough, "dolocationid:int,total_amount:double"),
    ],
)
def test_zone_reports_prune_columns_and_aggregate_before_join(
    trips, zones, report, columns
):
    plan = get_physical_plan(report(trips, zones))
    scan_index = plan.index(f"ReadSchema: struct<{columns}>")
    assert "partial_sum" in plan[plan.index("BroadcastHashJoin") : scan_index]


def test_trips_with_max_tip_does_not_shuffle_trips(trips):
    assert not SHUFFLE_PATTERN.search(
        get_physical_plan(daily_max_tip.trips_with_max_tip(trips))
    )


def test_trips_with_zones_does_not_shuffle(trips, zones):
    assert not SHUFFLE_PATTERN.search(get_physical_plan(trips_with_zones(trips, zones)))


def test_preview_uses_top_k_instead_of_global_sort(spark, small_source):
    plan = get_physical_plan(long_trips.preview(spark, small_source))
    assert "TakeOrderedAndProject" in plan
    assert not SHUFFLE_PATTERN.search(plan)


def test_codegen_methods_stay_under_jit_size_limit(
    spark, small_source, trips, zones, capsys
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        score_anomalies(trips, zones).explain("codegen")
        parse_trip_lines(read_table(spark, small_source, "trip_lines")).explain(
            "codegen"
        )
    method_bytes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_bytes)) < 8000


def get_shuffle_keys(df):
    """Execute ``df`` and return the partition keys of each shuffle; reused exchanges count once."""
    df.collect()
    plan = get_physical_plan(df).partition("\n+- == Initial Plan ==")[0]
    assert "rangepartitioning" not in plan
    return re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize(("job", "foldings"), [(version_history, 1), (ride_sharing, 2)])
def test_running_totals_add_one_shuffle_of_input_rows(
    spark, small_source, job, foldings
):
    range_total_shuffles = 2
    keys = get_shuffle_keys(job.run(spark, small_source))
    assert len([key for key in keys if key.endswith("_range")]) == 2
    assert len(keys) <= foldings + 1 + range_total_shuffles + (
        job is not version_history
    )


def test_large_merge_dry_run_shuffles_trips_once(spark, small_source):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        keys = get_shuffle_keys(update_impact.run(spark, small_source))
    assert len([key for key in keys if "tpep_pickup_datetime" in key]) == 1


def test_refresh_days_are_pushed_down_as_range_filters(spark, small_source):
    plan = get_physical_plan(
        read_trips_for_days(spark, small_source, ["2003-01-01", "2024-06-05"])
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert re.findall(r"\d{4}-\d\d-\d\d", pushed_filters) == [
        "2003-01-01",
        "2003-01-02",
        "2024-06-05",
        "2024-06-06",
    ]


def test_billable_trips_are_repartitioned_before_aggregation(spark):
    records = [trip(), trip(), trip(total_amount=-12.0), trip(seconds=5)]
    plan = get_physical_plan(billable_trips(create_dataframe(spark, "trips", records)))
    plan_before_join = plan[: plan.index("BroadcastHashJoin")]
    _, shuffle, shuffle_input = plan_before_join.partition("Exchange hashpartitioning")
    assert shuffle and "Aggregate" not in shuffle_input
