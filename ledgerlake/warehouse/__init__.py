"""Parquet tables with atomic multi-table commits and Spark catalog registration."""
