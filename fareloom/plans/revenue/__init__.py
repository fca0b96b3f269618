"""Analyses of fares, tips and revenue."""
