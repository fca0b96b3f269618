"""Data quality hotspots: vendors, codes, locations and dates with the highest violation rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from fareloom.functions.clock import Period
from fareloom.functions.columns import sum_columns
from fareloom.functions.trips import PICKUP_LOCATION, REPORTING_PERIOD, trip_date
from fareloom.plans.quality.validation import RULES, with_rule_violations
from fareloom.sources.tables import Source, read_trips, read_zones
from fareloom.workspace import materialize

ATTRIBUTES = ("vendorid", "payment_type", "ratecodeid", PICKUP_LOCATION, "trip_date")


def find_violation_hotspots(
    trips: DataFrame,
    zones: DataFrame,
    period: Period = REPORTING_PERIOD,
    min_violations: int = 5,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return attribute values that violate a rule at ``min_lift`` times the overall rate or more.

    ``fault_share`` is the value's share of all violations of that rule, which indicates how much
    fixing it would help.
    """
    flagged = with_rule_violations(trips, zones, period).withColumn(
        "trip_date", trip_date()
    )
    segments = materialize(
        flagged.groupBy(*ATTRIBUTES)
        .agg(
            count("*").alias("trip_count"),
            *(count_if(rule).alias(rule) for rule in RULES)
        )
        .withColumns({name: col(name).cast("string") for name in ATTRIBUTES})
        .unpivot(["trip_count", *RULES], list(ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*sum_columns(["trip_count", *RULES]))
        .unpivot(
            ["attribute", "value", "trip_count"], list(RULES), "rule", "fault_count"
        )
    )
    # Every trip is counted once per attribute, so summing over its values gives the overall totals.
    overall_totals = segments.groupBy("rule", "attribute").agg(
        F.sum("trip_count").alias("all_trips"), F.sum("fault_count").alias("all_faults")
    )
    return (
        segments.filter(col("fault_count") >= min_violations)
        .join(overall_totals, ["rule", "attribute"])
        .withColumn("fault_share", try_divide("fault_count", "all_faults"))
        .withColumn("lift", col("fault_share") * col("all_trips") / col("trip_count"))
        .filter(col("lift") >= min_lift)
        .drop("all_trips", "all_faults")
    )


def run(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    return find_violation_hotspots(
        read_trips(spark, source), read_zones(spark, source), period
    )
