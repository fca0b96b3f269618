"""Shared column expressions for timestamp arithmetic, monetary amounts and trip fields."""
