"""Data sources and sinks: landing folders, table snapshots and databases."""
