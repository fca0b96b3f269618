"""Compare flat, out-of-town and negotiated fares with the estimated metered fare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, struct

from fareloom.functions.trips import (
    METERED_RATE,
    PICKUP_LOCATION,
    duration_exact_minutes,
    has_plausible_readings,
)
from fareloom.operators.joins import join_back
from fareloom.operators.zones import BOROUGH, totals_by_zone
from fareloom.plans.models.fare_model import fit_fares
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import materialize

TARIFF_COLUMNS = ("base_fare", "per_mile", "per_minute")
CITYWIDE_ID = 0


def compare_flat_and_metered_fares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare average actual and estimated metered fares per pickup borough and rate code.

    ``dearer_share`` is the share of trips charged more than their estimated metered fare. The
    estimate uses the trip's distance and duration with the tariff fitted to metered trips from its
    pickup location. Locations with too few metered trips fall back to the citywide tariff, and
    their trips are counted in ``city_tariff_trips``. If there is no citywide fit either, the
    comparison is null. Locations missing from the lookup have a null borough.
    """
    location_tariffs = fit_fares(trips).select(PICKUP_LOCATION, *TARIFF_COLUMNS)
    city_tariff = fit_fares(
        trips.withColumn(PICKUP_LOCATION, lit(CITYWIDE_ID)), least_trips=1
    )
    city_tariff = materialize(
        city_tariff.select(struct(*TARIFF_COLUMNS).alias("tariff"))
    ).scalar()
    base_fare, per_mile, per_minute = (
        coalesce(name, city_tariff[name]) for name in TARIFF_COLUMNS
    )
    unmetered_trips = trips.filter(
        (col("ratecodeid") != METERED_RATE) & has_plausible_readings()
    )
    trips_with_estimates = join_back(
        unmetered_trips, location_tariffs, [PICKUP_LOCATION], "left"
    ).withColumn(
        "meter_fare",
        base_fare
        + per_mile * col("trip_distance")
        + per_minute * duration_exact_minutes(),
    )
    aggregations = {
        "trip_count": count("*"),
        "city_tariff_trips": count_if(isnull("base_fare")),
        "fares": F.sum("fare_amount"),
        "meter_fares": F.sum("meter_fare"),
        "dearer": F.sum((col("fare_amount") > col("meter_fare")).cast("int")),
    }
    rate_code_totals = totals_by_zone(
        trips_with_estimates,
        zones,
        PICKUP_LOCATION,
        BOROUGH,
        aggregations,
        "left",
        ratecodeid=col("ratecodeid"),
    )
    return rate_code_totals.select(
        "borough",
        "ratecodeid",
        "trip_count",
        "city_tariff_trips",
        (col("fares") / col("trip_count")).alias("average_fare"),
        (col("meter_fares") / col("trip_count")).alias("average_meter_fare"),
        (col("dearer") / col("trip_count")).alias("dearer_share"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return compare_flat_and_metered_fares(
        read_trips(spark, source), read_zones(spark, source)
    )
