"""Control whole-stage code generation to keep long chains of per-row arithmetic fast."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, leaving the rows unchanged.

    Spark fuses the operators between two shuffles into one method, and the JVM does not JIT-compile
    methods over 8000 bytes. Observing a metric ends the codegen stage without a shuffle.
    """
    return df.observe(f"rows_{uuid.uuid4().hex}", count("*"))
