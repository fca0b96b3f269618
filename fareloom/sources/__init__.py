"""Readers for the trip tables and the zone lookup in their source formats."""
