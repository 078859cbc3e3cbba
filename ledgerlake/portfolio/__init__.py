"""Portfolio holdings and performance: prices, positions, lots, risk and returns."""
