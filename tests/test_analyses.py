"""Test analyses on small, handcrafted inputs whose expected results can be verified manually."""

import math
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from fareloom.functions.trips import TRIP_KEY
from fareloom.plans.demand.congestion import congestion_delay
from fareloom.plans.demand.peak_fleet import peak_concurrent_trips
from fareloom.plans.demand.ride_sharing import shareable_trips
from fareloom.plans.lake.lookup_changes import lookup_changes
from fareloom.plans.lake.version_history import build_version_history
from fareloom.plans.network.publishable_counts import publishable_counts
from fareloom.plans.quality import validation
from fareloom.plans.quality.billable import billable_trips
from fareloom.plans.quality.drift import weekly_drift
from fareloom.plans.quality.fault_hotspots import find_violation_hotspots
from fareloom.plans.quality.reversals import match_reversals
from fareloom.plans.quality.update_impact import update_impact
from fareloom.plans.revenue.fare_index import fare_index
from fareloom.plans.revenue.flat_fares import compare_flat_and_metered_fares
from fareloom.sources.schemas import TRIP_COLUMNS
from fareloom.sources.tables import read_trips
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_rows,
    run_sql,
    read_parquet_rows,
    trip,
    update,
    zone,
)


def make_reversal(charge):
    """Build a reversal as meters report it: amounts negated and payment type always disputed."""
    negated_amounts = {
        name: -charge[name] for name in ("fare_amount", "tip_amount", "total_amount")
    }
    return charge | negated_amounts | {"payment_type": 4}


def test_union_of_valid_and_quarantined_trips_equals_input(
    spark, odd_source, output_dir
):
    for _ in range(2):
        validation.run(spark, odd_source, output_dir)
    valid_rows, quarantined_rows = (
        read_parquet_rows(
            Path(output_dir, validation.OUTPUT_NAME, f"outcome={outcome}"),
            *TRIP_COLUMNS,
        )
        for outcome in (validation.VALID, validation.QUARANTINED)
    )
    assert valid_rows
    assert_same_rows(
        valid_rows + quarantined_rows, collect_rows(run_sql(odd_source, "FROM trips"))
    )


def test_rebilled_trip_is_billable_only_at_new_price(spark):
    original = trip()
    rebilled = trip(fare_amount=8.0, total_amount=10.0)
    trips = [
        original,
        original,
        make_reversal(original),
        rebilled,
        rebilled,
        make_reversal(trip(vendorid=2)),
    ]
    assert collect_rows(billable_trips(create_dataframe(spark, "trips", trips))) == [
        tuple(rebilled.values())
    ]


def test_reversal_cancels_only_one_charge(spark):
    card = trip()
    cash = trip(payment_type=2)
    null_total = trip(total_amount=None)
    billable_df = billable_trips(
        create_dataframe(spark, "trips", [card, cash, make_reversal(card), null_total])
    )
    assert_same_rows(
        collect_rows(billable_df, "payment_type", "total_amount"),
        [(2, 12.0), (1, None)],
    )


def test_fully_cancelled_charges_are_not_billable(spark, medium_source):
    trips_df = read_trips(spark, medium_source)
    cancelled = match_reversals(trips_df).filter(
        "charge_count between 1 and reversal_count"
    )
    cancelled = set(collect_rows(cancelled, *TRIP_KEY, "amount"))
    assert cancelled
    assert not cancelled & set(
        collect_rows(billable_trips(trips_df), *TRIP_KEY, "total_amount")
    )


def test_congestion_uses_borough_baseline_for_sparse_routes_and_counts_all_trips(spark):
    busy_route = [trip(seconds=600)] * 9 + [trip(seconds=1500)]
    sparse_route = [trip(seconds=1875, trip_distance=0.25, dolocationid=3)]
    other_trips = [trip(trip_distance=0.0), trip(pulocationid=77)]
    zones_df = create_dataframe(
        spark, "zones", [zone("1"), zone("2", "South"), zone("3", "South")]
    )
    delays_df = congestion_delay(
        create_dataframe(spark, "trips", busy_route + sparse_route + other_trips),
        zones_df,
    )
    # Free-flow pace is 300 seconds per mile, so the two slow trips are delayed by 900 and 1800 s.
    expected = [("North", 10, 11, 1, 0.75, 2700 / 8775), (None, 10, 1, 0, 0.0, 0.0)]
    assert_same_rows(collect_rows(delays_df), expected)


def test_flat_fare_comparison_falls_back_to_citywide_tariff_for_sparse_locations(spark):
    metered_trips = [
        trip(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + minutes / 2,
        )
        for miles in range(1, 7)
        for minutes in range(5, 10)
    ]
    # The metered fare for a two-mile, ten-minute trip is 12.
    flat_fare_trips = [
        trip(ratecodeid=2, fare_amount=70.0),
        trip(ratecodeid=2, pulocationid=5),
    ]
    zones_df = create_dataframe(spark, "zones", [zone("1"), zone("5")])
    comparison_df = compare_flat_and_metered_fares(
        create_dataframe(spark, "trips", metered_trips + flat_fare_trips), zones_df
    )
    assert_same_rows(collect_rows(comparison_df), [("North", 2, 2, 1, 40.0, 12.0, 0.5)])


def test_drift_detects_extreme_values_and_distinguishes_null_nan_and_infinity(spark):
    weekly_fares = [
        (1e3, 1e3),
        (1e3, 1e6),
        (None, None),
        (math.nan, None),
        (math.inf, None),
    ]
    trips = [
        trip(at("2024-04-01") + timedelta(weeks=week), fare_amount=fare)
        for week, fares in enumerate(weekly_fares)
        for fare in fares
    ]
    drift_df = weekly_drift(create_dataframe(spark, "trips", trips)).filter(
        "column_name = 'fare_amount'"
    )
    shifted_shares = [
        share
        for _, share in sorted(collect_rows(drift_df, "week_start", "shifted_share"))
    ]
    assert shifted_shares == [None, 0.5, 1.0, 0.5, 0.5]


def test_update_impact_classifies_latest_update_per_trip(spark):
    corrected, withdrawn, added, ignored, unchanged = (
        trip(pulocationid=n) for n in range(5)
    )
    updates = [
        update(9, "2024-06-02", corrected, withdrawn=True),
        update(1, "2024-06-03", corrected | {"total_amount": 15.0}),
        update(2, "2024-06-02", withdrawn, withdrawn=True),
        *[update(3, "2024-06-02", added)] * 2,
        update(4, "2024-06-02", ignored, withdrawn=True),
    ]
    trips_df = create_dataframe(
        spark, "trips", [corrected, corrected, withdrawn, unchanged]
    )
    assert_same_rows(
        collect_rows(
            update_impact(trips_df, create_dataframe(spark, "trip_updates", updates))
        ),
        [
            (1, "corrected", 1, 2, Decimal("24.00"), Decimal("15.00")),
            (1, "withdrawn", 1, 1, Decimal("12.00"), Decimal("0.00")),
            (1, "added", 1, 0, Decimal("0.00"), Decimal("12.00")),
            (1, "ignored", 1, 0, Decimal("0.00"), Decimal("0.00")),
        ],
    )


def test_version_is_superseded_when_next_update_is_received(spark):
    received_at_by_id = {7: "2024-06-02", 3: "2024-06-05", 4: "2024-06-05"}
    updates = [
        update(update_id, received_at, trip())
        for update_id, received_at in received_at_by_id.items()
    ]
    updates += [updates[0], update(8, "2024-06-03", trip(None))]
    history_df = build_version_history(create_dataframe(spark, "trip_updates", updates))
    assert_same_rows(
        collect_rows(history_df, "update_id", "later_versions", "superseded_at"),
        [
            (7, 2, at("2024-06-05")),
            (3, 1, at("2024-06-05")),
            (4, 0, None),
            (8, 0, None),
        ],
    )


def test_lookup_changes_detects_added_retired_moved_and_renamed_locations(spark):
    old_zones = [zone("1"), zone("2"), zone("3"), zone("4"), zone("x")]
    new_zones = [zone("1", "South"), zone("2", name="Quays"), zone(" 04"), zone("5")]
    trips_df = create_dataframe(spark, "trips", [trip(), trip(dolocationid=3)])
    assert_same_rows(
        collect_rows(
            lookup_changes(
                trips_df,
                create_dataframe(spark, "zones", old_zones),
                create_dataframe(spark, "zones", new_zones),
            )
        ),
        [
            (1, "moved", 2, 0),
            (2, "renamed", 0, 1),
            (3, "retired", 0, 1),
            (5, "added", 0, 0),
        ],
    )


def test_vendor_with_disproportionate_violations_is_flagged_as_hotspot(spark):
    trips = [trip(vendorid=2, trip_distance=0.0)] * 6 + [trip(vendorid=2)] * 2
    trips += [trip(trip_distance=0.0)] * 2 + [trip()] * 30
    zones_df = create_dataframe(spark, "zones", [zone("1"), zone("2")])
    hotspots_df = find_violation_hotspots(
        create_dataframe(spark, "trips", trips), zones_df
    )
    assert collect_rows(hotspots_df) == [
        ("bad_distance", "vendorid", "2", 8, 6, 0.75, 3.75)
    ]


def test_peak_concurrency_spans_midnight_and_treats_dropoff_as_exclusive(spark):
    trips = [
        trip("2024-06-01 23:40"),
        trip("2024-06-01 23:50"),
        trip("2024-06-01 23:55"),
    ]
    assert_same_rows(
        collect_rows(peak_concurrent_trips(create_dataframe(spark, "trips", trips))),
        [
            (date(2024, 6, 1), 2, at("2024-06-01 23:55")),
            (date(2024, 6, 2), 1, at("2024-06-02")),
        ],
    )


def test_shareable_pairs_are_counted_without_materializing_them(spark):
    num_trips = 50_000
    trips = [
        trip(at("2024-06-01 10:00") + timedelta(milliseconds=n))
        for n in range(num_trips)
    ]
    counts_df = shareable_trips(create_dataframe(spark, "trips", trips))
    assert collect_rows(counts_df) == [
        (1, num_trips, num_trips, num_trips * (num_trips - 1) // 2)
    ]


def test_fare_index_detects_tariff_increase_despite_lower_average_fare(spark):
    def make_daily_trips(day):
        price, distances = (3.0, [2.0, 9.0, 9.0]) if day < 4 else (3.3, [2.0, 2.0, 9.0])
        return [
            trip(f"2024-05-0{day}", trip_distance=d, fare_amount=price * d)
            for d in distances
        ]

    trips = [record for day in range(1, 9) for record in make_daily_trips(day)]
    changes_df = fare_index(create_dataframe(spark, "trips", trips)).filter(
        "tariff_change"
    )
    expected = [(date(2024, 5, 4), pytest.approx(1.1, abs=0.015))]
    assert collect_rows(changes_df, "trip_date", "step_ratio") == expected


def test_duplicates_and_reversals_do_not_count_toward_publication_threshold(spark):
    same_hour_trips = [trip(seconds=600 + n) for n in range(5)]
    same_month_trips = [trip(f"2024-06-0{day}", dolocationid=3) for day in range(1, 6)]
    single_trip_records = [trip(pulocationid=9)] * 4 + [
        make_reversal(trip(pulocationid=9))
    ]
    counts_df = publishable_counts(
        create_dataframe(
            spark, "trips", same_hour_trips + same_month_trips + single_trip_records
        )
    )
    assert_same_rows(
        collect_rows(counts_df, "grain", "pulocationid", "trip_date", "trip_count"),
        [
            ("route_hour", 1, date(2024, 6, 1), 5),
            ("route_month", 1, None, 5),
            ("rest", None, None, 1),
        ],
    )
