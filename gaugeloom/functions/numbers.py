"""Numeric helpers for floating-point checks, safe division and deterministic hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences within this tolerance are floating-point rounding error and are treated as zero.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def is_outlier(value: Column, mean: Column, stddev: Column, n_sigmas: float) -> Column:
    """Return whether ``value`` is strictly more than ``n_sigmas`` standard deviations from ``mean``."""
    return F.abs(value - mean) - n_sigmas * stddev > TOLERANCE


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in the open interval (0, 1), deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
