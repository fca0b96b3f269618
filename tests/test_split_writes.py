"""Tests that valid and quarantined rows are written without a sort in any Spark session."""

from fareloom.plans.quality import validation
from tests.support import (
    capture_executed_plans,
    read_parquet_rows,
    trip,
    write_source,
    zone,
)


def test_write_does_not_sort_by_outcome_in_caller_provided_session(
    spark, tmp_path, output_dir
):
    trips = [trip(), trip(seconds=5), trip()]
    zones = [zone("1"), zone("2")]
    source = write_source(tmp_path / "in", trips=trips, zones=zones)
    session = spark.newSession()
    plans = capture_executed_plans(
        session, lambda: validation.run(session, source, output_dir)
    )
    (write_plan,) = (
        plan for plan in plans if "InsertInto" in plan and "outcome" in plan
    )
    assert "Sort [outcome" not in write_plan
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    partition_prefix = f"{output_dir}/{validation.OUTPUT_NAME}/outcome="
    assert [
        len(read_parquet_rows(partition_prefix + outcome))
        for outcome in ("valid", "quarantined")
    ] == [2, 1]
