"""Structured Streaming jobs that update output tables as files arrive in a landing directory.

Each job exposes ``start(stream, ..., output_dir)``, which returns the running query, and
``result(spark, output_dir)``, which reads its output. Meter records can arrive weeks late and must
not be dropped, so no watermarks are used. Unbounded state is therefore kept in date-partitioned
tables rather than Spark's state store, and each micro-batch reads only the affected partitions.
"""
