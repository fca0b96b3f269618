"""Batch jobs, one per module.

Each module defines a DataFrame transformation containing the job's logic, and a
``run(spark, source, ...)`` entry point that reads the inputs, writes any outputs and returns the
result. The ``.sql`` file next to each module is a reference implementation in plain DuckDB SQL; the
tests compare the two.
"""
