"""Reader for monthly Parquet deliveries with schema drift in column names, order and types."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareloom.sources.schemas import TRIP_SCHEMA, conform_to_schema
from fareloom.sources.tables import Source, resolve_table_location
from fareloom.storage import join_path, list_entry_names


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``deliveries`` directory as one trip table, tagging each row with its ``delivery``.

    Each file or subdirectory is one delivery. Spark's schema merging fails on a column that is an
    int in one file and a double in another, so each delivery is read with its own schema. Values
    that cannot be cast to the declared types become null and are kept as JSON in ``unfit_values``.
    """
    location = resolve_table_location(spark, source, "deliveries")
    entries = sorted(
        name
        for name in list_entry_names(spark, location)
        if not name.startswith(("_", "."))
    )
    if not entries:
        raise FileNotFoundError(f"There is no delivery in {location}")
    delivery_dfs = (
        conform_to_schema(
            spark.read.parquet(join_path(location, entry)), TRIP_SCHEMA, "unfit_values"
        ).withColumn("delivery", lit(entry.removesuffix(".parquet")))
        for entry in entries
    )
    return reduce(DataFrame.unionByName, delivery_dfs)
