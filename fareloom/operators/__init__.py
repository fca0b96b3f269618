"""Reusable DataFrame operators that are resistant to data skew from hot keys."""
