"""Instrument classification, name history and identity resolution."""
