"""Writers for fully overwritten results and incrementally updated, date-partitioned tables."""
