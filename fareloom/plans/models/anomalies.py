"""Score each trip by its deviation from the baseline for its route and rate code.

Each feature is conditioned on the preceding ones: distance on the route, duration on distance,
fare on both, and finally tolls. A long detour therefore shows up as an anomalous distance without
also flagging the fare, while an inflated fare on an ordinary trip is flagged on its own.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from fareloom.functions.columns import alias_columns
from fareloom.functions.numeric import finite_or_null
from fareloom.functions.trips import (
    MAX_FARE,
    ROUTE,
    duration_exact_minutes,
    has_plausible_readings,
)
from fareloom.operators.codegen import break_codegen_stage
from fareloom.operators.joins import join_back
from fareloom.operators.pooling import smooth_with_group_prior
from fareloom.operators.zones import BOROUGH, join_route_zones, deduplicate_zones
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import materialize

# Features in conditioning order, each with its minimum standard deviation on the log scale, so
# that tiny differences are not flagged on routes with a flat fare or no tolls.
MIN_STDDEV = {"distance": 0.05, "duration": 0.05, "fare": 0.04, "tolls": 0.4}
FEATURES = tuple(MIN_STDDEV)
FEATURE_PAIRS = tuple(combinations_with_replacement(FEATURES, 2))

GROUP_KEYS = (*ROUTE, "ratecodeid")
PRIOR_KEYS = ("pickup_borough", "dropoff_borough", "ratecodeid")
PRIOR_STRENGTH = 10.0
ANOMALY_THRESHOLD = 6.0


def score_anomalies(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return all trips with per-feature z-scores, ``anomaly_score`` and ``main_signal``.

    The score is the Mahalanobis distance over the non-null features. A trip is ``suspicious`` if
    the score exceeds ``ANOMALY_THRESHOLD`` or a feature is missing or not finite. Amounts are taken
    as absolute values, so a reversal scores about the same as the charge it cancels.
    """
    featurized = _with_features(trips)
    with_baselines = join_back(
        break_codegen_stage(featurized), _fit_baselines(featurized, zones), GROUP_KEYS
    )
    scored = _with_z_scores(with_baselines)

    z_scores = {name: col(f"{name}_z") for name in FEATURES}
    score = sqrt(sum(zeroifnull(z * z) for z in z_scores.values()))
    max_abs_z = greatest(*map(F.abs, z_scores.values()))
    main_signal = coalesce(
        *(when(F.abs(z) == max_abs_z, name) for name, z in z_scores.items())
    )
    return scored.select(
        *trips.columns,
        *z_scores.values(),
        score.alias("anomaly_score"),
        main_signal.alias("main_signal"),
        ((score > ANOMALY_THRESHOLD) | ~col("complete")).alias("suspicious"),
    )


def run(spark: SparkSession, source: Source) -> DataFrame:
    return score_anomalies(read_trips(spark, source), read_zones(spark, source))


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the features and the flags ``complete`` (no nulls) and ``teaches`` (training row)."""

    def log_scale(value: Column, offset: float) -> Column:
        return ln(when(value.isNotNull(), greatest(value, lit(0.0))) + offset)

    features = {
        "distance": log_scale(finite_or_null("trip_distance"), 0.1),
        "duration": log_scale(col("minutes"), 0.5),
        "fare": log1p(F.abs(finite_or_null("fare_amount"))),
        "tolls": log1p(F.abs(finite_or_null("tolls_amount"))),
    }
    is_plausible = has_plausible_readings() & (F.abs("tolls_amount") <= MAX_FARE)
    return (
        trips.withColumn("minutes", duration_exact_minutes())
        .withColumns(features)
        .withColumn("complete", isnotnull(sum(map(col, FEATURES))))
        .withColumn("teaches", col("complete") & is_plausible)
    )


def _fit_baselines(featurized: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the sample size, feature means and Cholesky factor per route and rate code.

    ``load_<a>_<b>`` is the change in feature b per unit of standardized residual in feature a.
    """
    model = _smoothed_sums(featurized, zones)
    sample_size = col("examples")
    means = {f"mean_{name}": col(f"sum_{name}") / sample_size for name in FEATURES}
    model = model.withColumns(means)
    for a, b in FEATURE_PAIRS:
        covariance = col(f"sum_{a}_{b}") / sample_size - col(f"mean_{a}") * col(
            f"mean_{b}"
        )
        residual_cov = covariance - sum(
            _factor_loading(prev, a) * _factor_loading(prev, b) for prev in _before(a)
        )
        loading = (
            sqrt(residual_cov + MIN_STDDEV[a] ** 2)
            if a == b
            else residual_cov / _factor_loading(a, a)
        )
        model = model.withColumn(f"load_{a}_{b}", loading)
    return model.drop(*(name for name in model.columns if name.startswith("sum_")))


def _smoothed_sums(featurized: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum features and their products per group, smoothing rare routes with a borough prior."""
    terms = {f"sum_{name}": col(name) for name in FEATURES}
    terms |= {f"sum_{a}_{b}": col(a) * col(b) for a, b in FEATURE_PAIRS}
    training_features = {
        name: when(col("teaches"), col(name)).otherwise(0.0) for name in FEATURES
    }
    aggregates = {"examples": count_if("teaches")} | {
        name: F.sum(terms[name]) for name in terms
    }
    group_sums = (
        featurized.withColumns(training_features)
        .groupBy(*GROUP_KEYS)
        .agg(*alias_columns(aggregates))
    )
    with_boroughs = materialize(
        join_route_zones(group_sums, deduplicate_zones(zones), BOROUGH, "left")
    )
    smoothed = smooth_with_group_prior(
        with_boroughs, PRIOR_KEYS, "examples", list(terms), PRIOR_STRENGTH
    )
    return smoothed.select(*group_sums.columns, "own_weight")


def _with_z_scores(df: DataFrame) -> DataFrame:
    """Add ``<feature>_z``: the standardized residual given the preceding non-null features.

    On a rare route, a trip would bias its own baseline. The Sherman-Morrison formula gives its
    leave-one-out residual from ``room``: sample size - 1 - the sum of preceding squared residuals.
    """
    sample_size = col("examples") / col("own_weight")
    df = df.withColumn("room", sample_size - 1)
    for name in FEATURES:
        residual = col(name) - col(f"mean_{name}")
        variance = _factor_loading(name, name) * _factor_loading(name, name)
        for prev in _before(name):
            loading = _factor_loading(prev, name)
            prev_residual = col(f"surprise_{prev}")
            residual -= zeroifnull(loading * prev_residual)
            variance += when(prev_residual.isNull(), loading * loading).otherwise(0.0)
        std_residual = col(f"surprise_{name}")
        remainder = col("room") - std_residual * std_residual
        denominator = when(remainder > 0, col("room") * remainder)
        leave_one_out_factor = sqrt(sample_size * (sample_size - 1) / denominator)
        z_score = std_residual * when(col("teaches"), leave_one_out_factor).otherwise(
            1.0
        )
        df = df.withColumn(f"surprise_{name}", residual / sqrt(variance))
        df = df.withColumns({f"{name}_z": z_score, "room": remainder})
    return df


def _before(feature: str) -> tuple[str, ...]:
    return FEATURES[: FEATURES.index(feature)]


def _factor_loading(factor: str, feature: str) -> Column:
    return col(f"load_{factor}_{feature}")
