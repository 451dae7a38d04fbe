"""Operators for roadside vehicle counts, delivered as CSV exports and topic messages."""
