"""Helpers for building test tables and comparing results with expected rows or DuckDB output."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from importlib.resources import files
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from fareloom.operators.joins import BROADCAST_LIMIT_SETTING
from fareloom.sources.schemas import (
    TRIP_SCHEMA,
    UPDATE_SCHEMA,
    ZONE_COLUMNS,
    ZONE_SCHEMA,
)

SCHEMAS = {
    "trips": to_arrow_schema(TRIP_SCHEMA),
    "zones": to_arrow_schema(ZONE_SCHEMA),
    "trip_updates": to_arrow_schema(UPDATE_SCHEMA),
    "zone_lines": pa.schema({"line_no": "int64", "line_text": "string"}),
    "trip_lines": pa.schema(
        {"line_id": "int64", "file_name": "string", "line_text": "string"}
    ),
}

# Force the plans used for very large inputs: no broadcast joins or shuffle partition coalescing.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

at = datetime.fromisoformat


def trip(pickup="2024-06-01 10:00", seconds=600, **fields):
    """Build a trip starting at ``pickup`` and lasting ``seconds``; ``fields`` override defaults."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    defaults = dict.fromkeys(TRIP_SCHEMA.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": end,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    return defaults | fields


def update(update_id, received, record, withdrawn=False):
    received_at = at(received) if isinstance(received, str) else received
    return {
        "update_id": update_id,
        "received_at": received_at,
        "withdrawn": withdrawn,
        **record,
    }


def zone(locationid, borough="North", name="Docks", service_zone="Inner"):
    return dict(
        zip(ZONE_COLUMNS, (locationid, borough, name, service_zone), strict=True)
    )


def write_table(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), SCHEMAS[table_name]), path)


def write_source(folder, **tables):
    """Write a Parquet source directory for the jobs. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            Path(folder, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def create_dataframe(spark, table_name, records):
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name]), schema
    )


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns), strict=True))


def read_parquet_rows(folder, *columns):
    """Read the rows of a Parquet directory in file name order, without using Spark."""
    part_files = sorted(Path(folder).glob("part-*.parquet"))
    return [
        row
        for path in part_files
        for row in collect_rows(pq.ParquetFile(path).read(), *columns)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats are compared approximately; NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def run_sql(source, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(Path(source, f"{table_name}.parquet"))
            )
            connection.execute(f"CREATE TABLE loaded AS FROM {table_name}")
            connection.unregister(table_name)
            connection.execute(f"ALTER TABLE loaded RENAME TO {table_name}")
        return pa.table(connection.sql(sql))


def load_library_sql(name):
    return files("fareloom").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def assert_matches_sql(actual, source, sql):
    expected = run_sql(source, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_concurrently(calls):
    """Run ``{name: (func, *args)}`` in a thread pool; return futures of Arrow tables by name.

    Query planning dominates the runtime of small jobs, so running them concurrently saves minutes.
    """

    def collect_as_arrow(func, *args):
        return func(*args).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(collect_as_arrow, *call) for name, call in calls.items()
        }


def get_file_mtimes(folder):
    """Return the modification time of each data file under ``folder``, recursively."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def write_corrupt_file(folder):
    """Write a deliberately corrupt Parquet file that fails any scan that opens it."""
    Path(folder, "part-00000-0-broken.parquet").write_text("PAR1")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(session, action):
    """Run ``action`` and return the physical plans of all queries it executed, including writes."""
    status_store = session._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    action()
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    return [execution.physicalPlanDescription() for execution in new_executions]


def count_scanned_rows(session, action):
    """Run ``action`` and return the total number of rows its queries read from Parquet files."""
    status_store = session._jsparkSession.sharedState().statusStore()
    as_java = session._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    num_executions = len(capture_executed_plans(session, action))
    total_rows = 0
    for execution in as_java(status_store.executionsList().takeRight(num_executions)):
        metrics = status_store.executionMetrics(execution.executionId())
        graph = status_store.planGraph(execution.executionId()).makeDotFile(metrics)
        scan_row_counts = re.findall(
            r"<b>Scan parquet.*?number of output rows: ([\d,]+)", graph
        )
        total_rows += sum(
            int(row_count.replace(",", "")) for row_count in scan_row_counts
        )
    return total_rows


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
