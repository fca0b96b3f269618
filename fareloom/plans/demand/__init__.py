"""Analyses of taxi demand by time and location."""
