"""Machine learning models trained on booking data."""
