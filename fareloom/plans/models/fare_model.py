"""Fit a linear regression of metered fare on distance and duration for each pickup location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    var_pop,
    when,
)

from fareloom.functions.trips import (
    PICKUP_LOCATION,
    duration_exact_minutes,
    is_plausibly_metered,
)
from fareloom.sources.tables import Source, read_trips

# Relative tolerance below which the covariance determinant is treated as floating-point noise.
EPSILON = 1e-12


def fit_fares(trips: DataFrame, least_trips: int = 30) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes by OLS, per location.

    The closed-form solution needs only means and covariances, which are plain aggregates, so even
    the busiest location is fitted in parallel across all tasks. The fit is null where miles or
    minutes are constant or collinear, because there is no unique solution.
    """
    metered = trips.filter(isnotnull(PICKUP_LOCATION) & is_plausibly_metered())
    metered = metered.withColumn("minutes", duration_exact_minutes())
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"

    var_miles, var_minutes, var_fare = map(var_pop, (miles, minutes, fare))
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (
        (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > EPSILON * var_miles * var_minutes)
    )
    divisor = when(is_solvable, determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_var = var_fare - per_mile * cov_fare_miles - per_minute * cov_fare_minutes

    fits = metered.groupBy(PICKUP_LOCATION).agg(
        count("*").alias("trip_count"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(residual_var <= 0, 0.0).otherwise(sqrt(residual_var)).alias("rmse"),
    )
    return fits.filter(col("trip_count") >= least_trips)


def run(spark: SparkSession, source: Source) -> DataFrame:
    return fit_fares(read_trips(spark, source))
