"""Tests comparing the stratified sample and distinct-route sketches with exact results."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from fareloom.plans.lake import trip_sample
from fareloom.plans.network import distinct_routes
from fareloom.session import temporary_settings
from tests.support import (
    LARGE_SCALE_CONF,
    at,
    collect_rows,
    run_sql,
    trip,
    write_source,
)

STRATUM_SIZES = {1: 6000, 2: 501, 3: 500, None: 40, 4: 3}

EXACT_ROUTES_SQL = """
SELECT
    grain,
    CAST(date_trunc(grain, tpep_pickup_datetime) AS DATE),
    count(*),
    count(DISTINCT (pulocationid, dolocationid))
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM trips)
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write trips spanning a month boundary. A third are duplicates of one cash trip per location."""
    rng = random.Random(8)
    trips = [
        (
            trip(
                at("2024-04-27") + timedelta(minutes=rng.randrange(15_000)),
                pulocationid=location,
                dolocationid=rng.choice([None, *range(2000)]),
            )
            if i % 3
            else trip(None, pulocationid=location, payment_type=2)
        )
        for location, size in STRATUM_SIZES.items()
        for i in range(size)
    ]
    return write_source(tmp_path_factory.mktemp("strata"), trips=trips)


@pytest.fixture(scope="module")
def sample(spark, source):
    return trip_sample.run(spark, source, seed=1).toArrow()


def test_sample_meets_stratum_quotas_with_source_rows(source, sample):
    quotas = {1: 60, 2: 6, 3: 5, None: 5, 4: 3}
    assert Counter(
        collect_rows(sample, "pulocationid", "stratum_rows", "sample_weight")
    ) == {
        (location, size, size / quotas[location]): quotas[location]
        for location, size in STRATUM_SIZES.items()
    }
    trips = run_sql(source, "FROM trips")
    assert Counter(collect_rows(sample, *trips.column_names)) <= Counter(
        collect_rows(trips)
    )


def test_duplicate_rows_are_sampled_independently(sample):
    sampled_rows = collect_rows(sample, "payment_type", "sample_weight")
    estimated_cash_trips = sum(
        weight for payment_type, weight in sampled_rows if payment_type == 2
    )
    standard_error = math.sqrt(sum(weight**2 for _, weight in sampled_rows) * 2 / 9)
    assert estimated_cash_trips == pytest.approx(
        sum(STRATUM_SIZES.values()) / 3, abs=3 * standard_error
    )


def test_sample_depends_on_seed_but_not_spark_config(spark, source, sample):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert Counter(collect_rows(trip_sample.run(spark, source, seed=1))) == Counter(
            collect_rows(sample)
        )
    assert Counter(collect_rows(trip_sample.run(spark, source, seed=2))) != Counter(
        collect_rows(sample)
    )


def test_route_estimates_are_within_tolerance_at_every_grain(spark, source):
    estimated = sorted(collect_rows(distinct_routes.run(spark, source)))
    exact = sorted(collect_rows(run_sql(source, EXACT_ROUTES_SQL)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )
