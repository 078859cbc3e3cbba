"""Brokerage transaction exports, loaded into a bronze, silver and gold warehouse on Spark."""
