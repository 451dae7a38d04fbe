"""Operators for parsing climate exports and analysing the resulting time series."""
