"""Tests for demand clustering, anomaly scoring and passenger count imputation on synthetic trips."""

import math
import random

import numpy as np
import pytest

from fareloom.functions.trips import duration_exact_minutes
from fareloom.plans.models import anomalies, demand_clusters, passenger_counts
from fareloom.sources.schemas import TRIP_COLUMNS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    run_sql,
    run_concurrently,
    trip,
    zone,
)

JOBS = {
    "clusters": demand_clusters.run,
    "scores": anomalies.run,
    "counts": passenger_counts.run,
}


@pytest.fixture(scope="module")
def results(spark, odd_source, empty_source):
    sources = {"odd": odd_source, "empty": empty_source}
    return run_concurrently(
        {
            (job, name): (JOBS[job], spark, sources[name])
            for job in JOBS
            for name in sources
        }
    )


@pytest.fixture
def zones(spark):
    return create_dataframe(
        spark, "zones", [zone("1"), zone("2", "South", "Airfield", "Airfield")]
    )


def make_metered_trip(rng, miles=None, **overrides):
    miles = miles or rng.lognormvariate(1, 0.15)
    minutes = round(4 * miles * rng.lognormvariate(0, 0.1), 2)
    defaults = {"seconds": 60 * minutes, "fare_amount": 3 + 2 * miles + 0.5 * minutes}
    return trip(trip_distance=miles, **defaults | overrides)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results, job):
    assert results[job, "empty"].result().num_rows == 0


def test_locations_with_same_peak_hours_share_a_cluster(spark):
    rng = random.Random(1)
    hours = {
        n: rng.choices(range(n % 4 * 6, n % 4 * 6 + 3), k=20 + 9 * n) for n in range(12)
    }
    trips = [
        trip(f"2024-06-01 {h:02}:30", pulocationid=n) for n in hours for h in hours[n]
    ]
    trips += [trip(pulocationid=99)] * 19
    trips += [trip(None, pulocationid=99), trip(pulocationid=None)] * 20

    profiles = np.array(
        [np.bincount(hours[n], minlength=24) / len(hours[n]) for n in hours]
    )
    expected = [
        (n, len(hours[n]), n % 4, math.dist(profiles[n], profiles[n % 4 :: 4].mean(0)))
        for n in hours
    ]
    clusters_df = demand_clusters.cluster_locations(
        create_dataframe(spark, "trips", trips)
    )
    assert_same_rows(collect_rows(clusters_df), expected)


def test_cluster_count_is_capped_at_distinct_demand_profiles(spark):
    trips = [trip(f"2024-06-01 0{n % 2}:00", pulocationid=n) for n in range(4)] * 20
    clusters_df = demand_clusters.cluster_locations(
        create_dataframe(spark, "trips", trips)
    )
    assert_same_rows(collect_rows(clusters_df), [(n, 20, n % 2, 0.0) for n in range(4)])


def test_edge_case_rows_produce_four_clusters(results):
    assert (
        len(set(collect_rows(results["clusters", "odd"].result(), "cluster_id"))) == 4
    )


def test_injected_anomalies_are_flagged_with_matching_signal(spark, zones):
    rng = random.Random(2)
    outliers = {
        "distance": make_metered_trip(rng, miles=25.0),
        "duration": make_metered_trip(rng, seconds=4800, fare_amount=25.0),
        "fare": make_metered_trip(rng, fare_amount=60.0, dolocationid=999),
        "tolls": make_metered_trip(rng, tolls_amount=80.0),
    }
    trips = [make_metered_trip(rng) for _ in range(2000)]
    trips += [
        record | {"store_and_fwd_flag": feature} for feature, record in outliers.items()
    ]

    flagged_df = anomalies.score_anomalies(
        create_dataframe(spark, "trips", trips), zones
    ).filter("suspicious")
    assert_same_rows(
        collect_rows(flagged_df, "store_and_fwd_flag", "main_signal"),
        [(f, f) for f in outliers],
    )


def test_z_scores_use_leave_one_out_statistics(spark, zones):
    rng = random.Random(3)
    trips = [
        make_metered_trip(rng, vendorid=n, tolls_amount=n % 3 * 2.5) for n in range(12)
    ]
    scored_df = anomalies.score_anomalies(
        create_dataframe(spark, "trips", trips), zones
    ).orderBy("vendorid")

    features_df = scored_df.select(
        "trip_distance", duration_exact_minutes(), "fare_amount", "tolls_amount"
    )
    log_features = np.log(np.add(collect_rows(features_df), [0.1, 0.5, 1, 1]))
    variance_floor = (
        np.diag(list(anomalies.MIN_STDDEV.values())) ** 2
        * len(trips)
        / (len(trips) - 1)
    )
    for i, z_scores in enumerate(
        collect_rows(scored_df, *(f"{name}_z" for name in anomalies.FEATURES))
    ):
        other_rows = np.delete(log_features, i, axis=0)
        cholesky_factor = np.linalg.cholesky(
            np.cov(other_rows.T, bias=True) + variance_floor
        )
        expected = np.linalg.solve(
            cholesky_factor, log_features[i] - other_rows.mean(0)
        )
        assert z_scores == pytest.approx(expected, abs=1e-6)


def test_edge_case_rows_get_finite_anomaly_scores(results, odd_source):
    scored = results["scores", "odd"].result()
    assert_same_rows(
        collect_rows(scored, *TRIP_COLUMNS),
        collect_rows(run_sql(odd_source, "FROM trips")),
    )
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()
    assert all(
        flag
        for fare, flag in collect_rows(scored, "fare_amount", "suspicious")
        if fare is None
    )


def test_imputed_passenger_counts_match_observed_distribution(spark, zones):
    rng = random.Random(4)
    group_shares = {1: 0.1, 2: 0.6}
    trips = [
        trip(
            seconds=i,
            pulocationid=location,
            passenger_count=(4 if rng.random() < share else 1) if i % 2 else None,
        )
        for location, share in group_shares.items()
        for i in range(4000)
    ]
    result_df = passenger_counts.impute_passenger_counts(
        create_dataframe(spark, "trips", trips), zones
    )
    imputed_rows = collect_rows(
        result_df.filter("imputed"), "pulocationid", "passenger_count"
    )

    assert {count for _, count in imputed_rows} == {1, 4}
    for location, share in group_shares.items():
        assert imputed_rows.count((location, 4)) / 2000 == pytest.approx(
            share, abs=0.04
        )


def test_imputation_only_changes_null_passenger_counts(results, odd_source):
    result, trips = results["counts", "odd"].result(), run_sql(odd_source, "FROM trips")
    assert result["passenger_count"].null_count == 0
    records = result.to_pylist()
    reverted = (
        row | {"passenger_count": None} if row["imputed"] else row for row in records
    )
    assert_same_rows(
        [tuple(row[name] for name in TRIP_COLUMNS) for row in reverted],
        collect_rows(trips),
    )
