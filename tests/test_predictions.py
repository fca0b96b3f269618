"""Tests for the trained models: holdout accuracy, label leakage and row preservation."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from fareloom.functions.clock import Period, interval_seconds
from fareloom.functions.trips import DROPOFF_TIME, PICKUP_TIME, has_plausible_duration
from fareloom.plans.models import demand_forecast, generous_tip, trip_duration
from fareloom.sources.tables import read_trips
from tests.support import assert_same_rows, collect_rows, run_sql, run_concurrently

JOBS = {
    "duration": trip_duration.run,
    "tip": generous_tip.run,
    "demand": demand_forecast.run,
}
PREDICTION_COLUMNS = {
    "duration": "predicted_minutes",
    "tip": "generous_chance",
    "demand": "forecast_pickups",
}

TIMED_TRIPS_SQL = """
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS actual_minutes
FROM trips
WHERE actual_minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 200
"""
PICKUP_MONTH_SQL = "strftime(tpep_pickup_datetime, '%Y-%m')"

# Reference queries for each job's output, excluding the prediction column.
EXPECTED_COLUMNS_SQL = {
    "duration": f"{TIMED_TRIPS_SQL} AND {PICKUP_MONTH_SQL} = '2024-06'",
    "tip": f"""
        SELECT
            vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            fare_amount, tip_amount, tip_amount >= fare_amount / 4 AS generous
        FROM trips
        WHERE {PICKUP_MONTH_SQL} = '2024-06' AND payment_type = 1
            AND isfinite(fare_amount + tip_amount) AND fare_amount > 0 AND tip_amount >= 0
    """,
    "demand": """
        WITH pickups AS (
            SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour
            FROM trips
            WHERE pulocationid IS NOT NULL AND hour >= '2024-04-01' AND hour < '2024-07-01'
        ),
        hours AS (
            SELECT DISTINCT
                pulocationid,
                unnest(range(DATE '2024-06-24', DATE '2024-07-01', INTERVAL 1 HOUR)) AS hour_start
            FROM (SELECT DISTINCT pulocationid FROM pickups WHERE hour < '2024-06-24')
        )
        SELECT
            h.pulocationid,
            hour_start,
            count(*) FILTER (hour = hour_start) AS actual_pickups,
            count(*) FILTER (hour < hour_start) / 12 AS baseline_pickups
        FROM hours h
        LEFT JOIN pickups p ON p.pulocationid = h.pulocationid
            AND strftime(hour, '%w %H') = strftime(hour_start, '%w %H')
        GROUP BY ALL
    """,
}


def write_source_with_altered_labels(spark, source, path):
    """Copy the source, altering June's durations and tips and duplicating its last week's trips."""
    pickup = col(PICKUP_TIME)
    trips_df = read_trips(spark, source)
    is_june = Period.parse("2024-06-01:2024-06-30").contains(pickup)
    overrides = {
        DROPOFF_TIME: when(
            is_june & has_plausible_duration(), pickup + interval_seconds(600)
        ),
        "tip_amount": when(is_june, 3 * col("tip_amount")),
        "total_amount": when(is_june, 1.0),
    }
    altered_df = trips_df.withColumns(
        {name: coalesce(value, name) for name, value in overrides.items()}
    )
    last_week_df = altered_df.filter(
        Period.parse("2024-06-24:2024-06-30").contains(pickup)
    )
    altered_df.union(last_week_df).write.parquet(path)
    return {"trips": path, "zones": f"{source}/zones.parquet"}


@pytest.fixture(scope="module")
def results(spark, medium_source, odd_source, empty_source, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("altered")
    sources = {
        "sample": medium_source,
        "altered": write_source_with_altered_labels(
            spark, medium_source, str(tmp_dir / "trips")
        ),
        "odd": odd_source,
        "empty": empty_source,
    }
    return run_concurrently(
        {
            (job, name): (JOBS[job], spark, sources[name])
            for job in JOBS
            for name in sources
        }
    )


def columns(table, *names):
    return [table[name].to_numpy() for name in names]


def test_duration_model_outperforms_linear_distance_baseline(results, medium_source):
    training = run_sql(
        medium_source,
        f"{TIMED_TRIPS_SQL} AND {PICKUP_MONTH_SQL} IN ('2024-04', '2024-05')",
    )
    coefficients = np.polyfit(
        *columns(training, "trip_distance", "actual_minutes"), deg=1
    )
    holdout = results["duration", "sample"].result()
    miles, actual, predicted = columns(
        holdout, "trip_distance", "actual_minutes", "predicted_minutes"
    )
    baseline_mae = np.abs(np.polyval(coefficients, miles) - actual).mean()
    assert np.abs(predicted - actual).mean() <= 0.85 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(results):
    labels, probabilities = columns(
        results["tip", "sample"].result(), "generous", "generous_chance"
    )
    negative_scores = np.sort(probabilities[~labels])
    positive_ranks = [
        np.searchsorted(negative_scores, probabilities[labels], side)
        for side in ("left", "right")
    ]
    assert np.mean(positive_ranks) / len(negative_scores) >= 0.72
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.06)


def test_forecast_outperforms_weekly_mean_baseline(results):
    actual, baseline, forecast = columns(
        results["demand", "sample"].result(),
        "actual_pickups",
        "baseline_pickups",
        "forecast_pickups",
    )
    assert np.mean((forecast - actual) ** 2) < np.mean((baseline - actual) ** 2)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("job", JOBS)
def test_predictions_have_no_label_leakage(results, job):
    original, altered = (
        np.sort(results[job, name].result()[PREDICTION_COLUMNS[job]].to_numpy())
        for name in ("sample", "altered")
    )
    nearest = original[
        np.searchsorted(original, altered - 1e-9).clip(max=len(original) - 1)
    ]
    assert np.abs(nearest - altered).max() < 1e-9


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_rows_are_scored_exactly_once(results, odd_source, job):
    scored = results[job, "odd"].result()
    expected = run_sql(odd_source, EXPECTED_COLUMNS_SQL[job])
    assert scored.column_names == [*expected.column_names, PREDICTION_COLUMNS[job]]
    assert_same_rows(
        collect_rows(scored, *expected.column_names), collect_rows(expected)
    )
    predictions = scored[PREDICTION_COLUMNS[job]].to_numpy()
    assert len(predictions) > 0
    assert np.all(np.isfinite(predictions) & (predictions >= 0))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results, job):
    assert results[job, "empty"].result().num_rows == 0


def test_forecast_requires_whole_weeks(spark, empty_source):
    with pytest.raises(ValueError, match="whole weeks"):
        demand_forecast.run(spark, empty_source, Period.parse("2024-06-01:2024-06-30"))
