"""Zone lookup CSV readers. Schemas are never inferred, so ids keep padding and leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, lit, min_by

from fareloom.sources.schemas import ZONE_COLUMNS, ZONE_SCHEMA
from fareloom.workspace import new_scratch_folder

LINES_PER_FILE = 1_000_000


def read_zone_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read well-formed CSV with column names from the header and multiline quoted fields."""
    return spark.read.csv(location, header=True, multiLine=True, escape='"')


def read_raw_zone_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read possibly malformed CSV as one row per line, mapping fields to columns by position.

    Blank lines are skipped, missing and empty fields are null and extra fields are ignored.
    """
    return spark.read.csv(
        location, schema=ZONE_SCHEMA, header=True, escape='"', recursiveFileLookup=True
    )


def parse_zone_lines(
    lines: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Parse a zone lookup delivered as the numbered lines (line_no, line_text) of a CSV file.

    The lines are written to scratch files that each start with the header, so they are parsed in
    parallel and by exactly the same rules as a delivered file.
    """
    spark = lines.sparkSession
    non_blank_lines = lines.filter(col("line_text").rlike(r"[^\x00-\x20]"))
    header_line_no, header = non_blank_lines.agg(
        F.min("line_no"), min_by("line_text", "line_no")
    ).first()
    chunked_lines = non_blank_lines.withColumn(
        "part", floor(col("line_no") / lines_per_file)
    )
    headers = chunked_lines.select("part").distinct()
    headers = headers.withColumn("line_text", lit(header or ",".join(ZONE_COLUMNS)))
    location = new_scratch_folder(spark, "zone-edition")
    (
        chunked_lines.filter(col("line_no") != lit(header_line_no))
        .unionByName(headers, allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", asc_nulls_first("line_no"))
        .select("part", "line_text")
        .write.partitionBy("part")
        .text(location)
    )
    return read_raw_zone_csv(spark, location)
