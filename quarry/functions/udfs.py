"""User functions: applying a Python function to a column and registering it for SQL.

Functions here are vectorised pandas UDFs: Spark hands them Arrow batches, so
the Python cost is per batch, not per row.  Inputs are cast to the declared
type first and nulls pass through as nulls.  The UDF objects are built on
first use, since building one needs an active session.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _cube_double(values: pd.Series) -> pd.Series:
    """x³ as a double."""
    return values.astype("float64") ** 3


def _cube_long(values: pd.Series) -> pd.Series:
    """x³ as a 64-bit integer (nulls stay null)."""
    v = values.astype("Int64")
    return v * v * v


@cache
def cube_udf():
    return F.pandas_udf(_cube_double, "double")


@cache
def cube_long_udf():
    return F.pandas_udf(_cube_long, "long")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def apply_cube(column: Column | str) -> Column:
    return cube_udf()(_col(column).cast("double"))


def apply_cube_long(column: Column | str) -> Column:
    return cube_long_udf()(_col(column).cast("long"))


def register_cube(spark: SparkSession, name: str = "cubed") -> str:
    """Register the cube function for SQL and ``selectExpr``; returns the name."""
    spark.udf.register(name, cube_udf())
    return name
