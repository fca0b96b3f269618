"""Data quality jobs that find invalid, duplicate and unmatched trip records."""
