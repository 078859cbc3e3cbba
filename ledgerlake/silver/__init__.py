"""Transformations from raw bronze text to typed staging rows, dimensions and facts."""
