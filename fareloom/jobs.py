"""Job registry and entry points for running batch and streaming jobs end to end."""

import inspect
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from fareloom.plans.demand import (
    cab_runs,
    congestion,
    hourly_flow,
    peak_fleet,
    pickup_wait,
    ride_sharing,
    unusual_days,
    weekly_traffic,
)
from fareloom.plans.lake import (
    compaction,
    csv_archive,
    curation,
    daily_staging,
    daily_totals,
    lookup_changes,
    lookup_refresh,
    raw_staging,
    reconciliation,
    trip_merge,
    trip_sample,
    version_history,
    wide_trips,
    zone_edition,
)
from fareloom.plans.models import (
    anomalies,
    demand_clusters,
    demand_forecast,
    fare_model,
    generous_tip,
    passenger_counts,
    trip_duration,
)
from fareloom.plans.network import (
    borough_flows,
    distinct_routes,
    flow_rank,
    publishable_counts,
    route_durations,
    service_areas,
    top_destinations,
    travel_times,
)
from fareloom.plans.quality import (
    billable,
    column_profile,
    drift,
    duplicates,
    fare_outliers,
    fault_hotspots,
    location_coverage,
    reversals,
    total_audit,
    update_impact,
    validation,
)
from fareloom.plans.reports import (
    daily_max_tip,
    full_refresh,
    long_trips,
    steps,
    zone_fares,
)
from fareloom.plans.reports.standing import REPORTS
from fareloom.plans.revenue import (
    daily_trend,
    distance_bands,
    fare_change,
    fare_index,
    fare_quantiles,
    flat_fares,
    long_trip_share,
    payment_mix,
    rollup,
    top_tips,
)
from fareloom.sinks.results import overwrite_parquet, resolve_result_location
from fareloom.sources.deliveries import read_deliveries
from fareloom.sources.schemas import TRIP_SCHEMA, UPDATE_SCHEMA
from fareloom.sources.tables import Source, resolve_table_location, read_zones
from fareloom.streaming import (
    busy_spells,
    fare_windows,
    latest_versions,
    live_long_trips,
    live_revenue,
    live_validation,
    max_tip_trips,
    update_delays,
)
from fareloom.streaming.runner import read_landing_stream
from fareloom.workspace import intermediate_scope, resolve_output_folder


def run_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the four standard reports and return (job, output_name, row_count) for each."""
    report_dir = resolve_output_folder(spark, output_dir)
    summary_dfs = [
        run_job(spark, name, source, report_dir).select(
            lit(name).alias("job"),
            lit(report.output_name).alias("output_name"),
            count("*").alias("row_count"),
        )
        for name, report in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


BATCH_JOBS = {
    **{name: report.run for name, report in REPORTS.items()},
    "all_reports": run_reports,
    "full_refresh": full_refresh.run,
    "trips_with_max_tip": daily_max_tip.run_trips,
    "preview_longest_trips": long_trips.preview,
    "preview_highest_fares": zone_fares.preview,
    "long_trip_records": steps.long_trip_records,
    "trip_durations": steps.trip_durations,
    "trip_dates": steps.trip_dates,
    "amounts_as_money": steps.amounts_as_money,
    "pickup_zone_pairs": steps.pickup_zone_pairs,
    "dropoff_zone_pairs": steps.dropoff_zone_pairs,
    "unrounded_borough_revenue": steps.unrounded_borough_revenue,
    "zone_fare_totals": steps.zone_fare_totals,
    "long_trips_longest_first": steps.long_trips_longest_first,
    "max_tip_trips_by_date": steps.max_tip_trips_by_date,
    "stage_raw_datasets": raw_staging.run,
    "stage_trips_by_day": daily_staging.run,
    "reconcile_staged_trips": reconciliation.run,
    "scan_csv_zones": zone_edition.run,
    "scan_drifting_trip_files": read_deliveries,
    "ingest_trip_csv": csv_archive.run,
    "trips_with_zones": wide_trips.run,
    "trip_version_history": version_history.run,
    "upsert_trip_updates": trip_merge.run,
    "merge_into_stored_trips": trip_merge.run_merge,
    "refresh_daily_totals": daily_totals.run,
    "refresh_stored_daily_totals": daily_totals.run_refresh,
    "zone_lookup_refresh": lookup_refresh.run,
    "zone_lookup_changes": lookup_changes.run,
    "stratified_trip_sample": trip_sample.run,
    "compact_trip_table": compaction.run,
    "build_curated_trips": curation.run,
    "validate_trips": validation.run,
    "dedupe_trips": duplicates.run,
    "trip_column_profile": column_profile.run,
    "location_coverage_audit": location_coverage.run,
    "fare_total_audit": total_audit.run,
    "match_fare_reversals": reversals.run,
    "fare_outliers_by_route": fare_outliers.run,
    "billable_trips": billable.run,
    "update_impact_by_vendor": update_impact.run,
    "weekly_column_drift": drift.run,
    "fault_hotspots": fault_hotspots.run,
    "revenue_rollup": rollup.run,
    "daily_borough_revenue_trend": daily_trend.run,
    "monthly_zone_fare_change": fare_change.run,
    "top_tips_by_borough_day": top_tips.run,
    "long_trip_share_by_zone": long_trip_share.run,
    "payment_mix_by_borough": payment_mix.run,
    "fare_and_tip_by_distance": distance_bands.run,
    "approx_fare_quantiles": fare_quantiles.run,
    "daily_fare_index": fare_index.run,
    "flat_fares_against_meter": flat_fares.run,
    "weekday_hour_traffic": weekly_traffic.run,
    "hourly_zone_flow": hourly_flow.run,
    "peak_concurrent_trips": peak_fleet.run,
    "next_pickup_wait": pickup_wait.run,
    "shareable_trips": ride_sharing.run,
    "link_trips_into_cab_runs": cab_runs.run,
    "unusual_demand_days": unusual_days.run,
    "congestion_delay_by_hour": congestion.run,
    "borough_flow_matrix": borough_flows.run,
    "top_destinations_per_zone": top_destinations.run,
    "route_duration_percentiles": route_durations.run,
    "approx_distinct_routes": distinct_routes.run,
    "publishable_route_counts": publishable_counts.run,
    "zone_flow_rank": flow_rank.run,
    "zone_travel_times": travel_times.run,
    "zone_communities": service_areas.run,
    "zone_fare_model": fare_model.run,
    "predict_trip_duration": trip_duration.run,
    "predict_generous_tip": generous_tip.run,
    "forecast_zone_demand": demand_forecast.run,
    "cluster_zones_by_demand": demand_clusters.run,
    "trip_anomaly_scores": anomalies.run,
    "impute_passenger_count": passenger_counts.run,
}


class StreamJob(NamedTuple):
    """A streaming job's start function and the source table it monitors for new files."""

    start: Callable[..., StreamingQuery]
    table: str


STREAM_JOBS = {
    "stream_long_trips": StreamJob(live_long_trips.start, "trips"),
    "stream_validate_trips": StreamJob(live_validation.start, "trips"),
    "stream_revenue_by_borough": StreamJob(live_revenue.start, "trips"),
    "stream_zone_fare_windows": StreamJob(fare_windows.start, "trips"),
    "stream_trips_with_max_tip": StreamJob(max_tip_trips.start, "trips"),
    "stream_zone_busy_spells": StreamJob(busy_spells.start, "trips"),
    "stream_upsert_trips": StreamJob(latest_versions.start, "trip_updates"),
    "stream_late_updates": StreamJob(update_delays.start, "trip_updates"),
}
STREAM_SCHEMAS = {"trips": TRIP_SCHEMA, "trip_updates": UPDATE_SCHEMA}


def job_accepts_parameter(name: str, parameter: str) -> bool:
    """Return whether the named batch or streaming job accepts ``parameter``."""
    job = _look_up(BATCH_JOBS | STREAM_JOBS, name)
    functions = (start_stream, job.start) if isinstance(job, StreamJob) else (job,)
    return any(
        parameter in inspect.signature(function).parameters for function in functions
    )


def run_job(
    spark: SparkSession, name: str, source: Source, output_dir: str, **options: object
) -> DataFrame:
    """Run a batch job, overwrite only its output in ``output_dir`` and return the written data.

    If the job does not write its own output, its result is written to ``<name>.parquet``. Every
    job rejects an output path that would overwrite or write into one of its input tables.
    """
    job = _look_up(BATCH_JOBS, name)
    with intermediate_scope(spark):
        if job_accepts_parameter(name, "output_dir"):
            return job(spark, source, output_dir, **options)
        output_path = resolve_result_location(
            spark, source, output_dir, f"{name}.parquet"
        )
        return overwrite_parquet(job(spark, source, **options), output_path)


def start_stream(
    spark: SparkSession,
    name: str,
    source: Source,
    output_dir: str,
    files_per_batch: int | None = None,
    file_pattern: str = "*",
    **options: object,
) -> StreamingQuery:
    """Start or resume a streaming job. Without ``every_seconds`` it stops once it has caught up."""
    start, table = _look_up(STREAM_JOBS, name)
    landing_dir = resolve_table_location(spark, source, table)
    schema = STREAM_SCHEMAS[table]
    inputs = [
        read_landing_stream(spark, landing_dir, schema, files_per_batch, file_pattern)
    ]
    if job_accepts_parameter(name, "zones"):
        inputs.append(read_zones(spark, source))
    return start(*inputs, output_dir, **options)


def _look_up[Job](jobs: Mapping[str, Job], name: str) -> Job:
    if name not in jobs:
        raise ValueError(f"Unknown job {name!r}; choose from {', '.join(jobs)}")
    return jobs[name]
