"""Generic table loading and small declared tables.

``load_table`` reads any format Spark knows, optionally registers a view and
caches the table.  Caching is off by default: it only pays when a table is
read several times, and at scale it competes with execution memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.files import CSV_READ_OPTIONS


def load_table(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "csv",
    *,
    header: bool = True,
    infer_types: bool = True,
    schema: str | None = None,
    view: str | None = None,
    cache: bool = False,
    **options: str,
) -> DataFrame:
    """Load ``path`` in format ``fmt``; optionally register ``view`` and cache.

    ``header`` and ``infer_types`` apply to CSV; a declared ``schema`` replaces inference.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).options(header=header, inferSchema=infer_types and schema is None)
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if cache:
        df = df.cache()
    if view:
        df.createOrReplaceTempView(view)
    return df


def declared_table(spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str) -> DataFrame:
    """A small table from literal rows and a DDL schema (lookups, fixtures).

    The rows travel with the query plan, so this is for tables of bounded size.
    """
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def key_range(spark: SparkSession, start: int, end: int, name: str = "id", partitions: int | None = None) -> DataFrame:
    """Longs from ``start`` to ``end`` (end excluded), generated in parallel."""
    return spark.range(start, end, numPartitions=partitions).toDF(name)
