"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(fahrenheit: Column | str) -> Column:
    """5 x (F - 32) / 9 as a double."""
    f = F.col(fahrenheit) if isinstance(fahrenheit, str) else fahrenheit
    return F.lit(5.0) * (f.cast("double") - F.lit(32.0)) / F.lit(9.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 (ANSI mode would fail)."""
    return F.try_divide(numerator, denominator)
