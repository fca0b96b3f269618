"""Parser for archived trip CSV files, which have varying headers and may contain malformed lines.

Spark's CSV reader applies one column order to all files and accepts numbers such as ``1e3`` and
``NaN``, so lines are split and cast here instead, using only built-in functions.
"""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from fareloom.functions.numeric import is_finite
from fareloom.operators.codegen import break_codegen_stage
from fareloom.operators.joins import join_back
from fareloom.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from fareloom.workspace import materialize

LINE_COLUMNS = ("line_id", "file_name", "line_text")
OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# The regex that raw values of each column type must match.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(?:\.\d+)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "string": r"[^,]+",
}


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files as one row per line, in the format that ``parse_trip_lines`` expects."""
    # File splits are numbered in no fixed order, so offset the ids of all but the first split.
    is_later_split = col("_metadata.file_block_start") > 0
    line_id = monotonically_increasing_id() + when(is_later_split, 2**62).otherwise(0)
    lines = spark.read.text(location).select(line_id, "_metadata.file_path", "value")
    return materialize(lines.toDF(*LINE_COLUMNS))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines (line_id, file_name, line_text) of unquoted CSV files into typed columns.

    The line with a file's lowest ``line_id`` is its header. Every other non-empty line yields a row
    with the input columns, a ``status`` and the trip columns, which are null unless the status is
    ``OK``. Headers are joined to the lines, so a large file can be parsed in parallel.
    """
    # A failed cast throws a costly exception inside Spark, so validate the format first.
    typed_df = break_codegen_stage(_split_lines(lines)).withColumns(
        {
            field.name: when(
                col("well_spelled"), _text_column(field.name).try_cast(field.dataType)
            )
            for field in TRIP_SCHEMA
        }
    )
    status = (
        when(~col("complete"), FIELD_COUNT)
        .when(reduce(and_, map(_is_parsed, TRIP_SCHEMA)), OK)
        .otherwise(BAD_VALUE)
    )
    values = (when(col("status") == OK, col(name)).alias(name) for name in TRIP_COLUMNS)
    return typed_df.withColumn("status", status).select(
        *LINE_COLUMNS, "status", *values
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split lines into raw fields; check field count (``complete``), format (``well_spelled``)."""
    return (
        join_back(
            lines.filter(col("line_text") != ""), _parse_headers(lines), ["file_name"]
        )
        .filter(col("line_id") != col("header_id"))
        .withColumn("fields", split("line_text", ","))
        .select(
            *LINE_COLUMNS,
            *(_extract_field(name).alias(f"{name}_text") for name in TRIP_COLUMNS),
            (size("fields") == col("header_fields")).alias("complete"),
        )
        .withColumn("well_spelled", _matches_type_patterns())
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, field count and column indexes (-1 if missing)."""
    header_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    # Column names are ASCII, so avoid lower(), whose first call takes seconds on each executor.
    header = translate("line_text", ascii_uppercase, ascii_lowercase)
    column_names = transform(split(header, ","), lambda name: trim(name))
    column_indexes = (
        (array_position("names", n) - 1).cast("int").alias(f"{n}_at")
        for n in TRIP_COLUMNS
    )
    return (
        join_back(lines, header_ids, ["file_name", "line_id"], "left_semi")
        .withColumn("names", column_names)
        .select(
            "file_name",
            col("line_id").alias("header_id"),
            size("names").alias("header_fields"),
            *column_indexes,
        )
    )


def _extract_field(name: str) -> Column:
    return nullif(trim(get("fields", f"{name}_at")), lit(""))


def _text_column(name: str) -> Column:
    return col(f"{name}_text")


def _is_parsed(field: StructField) -> Column:
    """Check that a field is empty or was cast successfully (no overflow or invalid date)."""
    has_value = (
        is_finite(field.name)
        if field.dataType == DoubleType()
        else isnotnull(field.name)
    )
    return _text_column(field.name).isNull() | has_value


def _matches_type_patterns() -> Column:
    """Check all fields against ``TYPE_PATTERNS`` with a single regex match per line."""
    raw_values = (coalesce(_text_column(name), lit("")) for name in TRIP_COLUMNS)
    pattern = ",".join(
        f"(?:{TYPE_PATTERNS[f.dataType.simpleString()]})?" for f in TRIP_SCHEMA
    )
    return concat_ws(",", *raw_values).rlike(rf"\A{pattern}\z")
