"""Audits of export files, raw rows and staged bookings."""
