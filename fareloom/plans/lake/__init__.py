"""Jobs that load and maintain data lake tables."""
