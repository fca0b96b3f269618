"""Fareloom: taxi trip reports, data lake maintenance and models, built on Spark DataFrames."""

__version__ = "0.1.0"
