"""Rounding and guarded arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(col: Column, digits: int) -> Column:
    """Round a double to `digits` decimals, halves away from zero.

    The value is scaled first, so 1.005 (stored just below the half) gives
    1.0, as most engines round binary doubles.
    """
    scale = float(10**digits)
    return F.round(col.cast("double") * scale) / scale


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is zero or null."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when whole is zero or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def count_true(col: Column) -> Column:
    """Number of rows where the boolean column is true, as bigint."""
    return F.count_if(col).cast("long")


def count_false(col: Column) -> Column:
    """Number of rows where the boolean column is false, as bigint."""
    return F.count_if(~col).cast("long")
