"""Intermediate tables in the shared folder, which cut a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import run_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a result once and go on from the written copy.

    The copy lies in the shared folder that spark.checkpoint.dir names, so losing an
    executor costs no recomputation and later steps read only the columns they use.
    """
    folder = run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
