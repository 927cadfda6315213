"""Seeded sampling and splitting.

``DataFrame.randomSplit`` sorts every partition by all columns and scans the
input once per part to stay repeatable.  When only a label or per-part sizes
are needed, one uniform draw per row does the same job in a single pass: the
split index is the bucket of the cumulative normalised weights that the draw
falls into.  Draws are hashes of the seed and of what identifies a row, so the same seed gives
the same rows however the input is cut into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# What identifies a row of a table read from files.
FILE_ROW = ("_metadata.file_name", "_metadata.row_index")


def row_draw(seed: int, keys: Sequence[str] = FILE_ROW) -> Column:
    """A number in [0, 1) for every row, fixed by the seed and the row's keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 53)) / F.lit(float(1 << 53))


def split_index(draw: Column, weights: Sequence[float]) -> Column:
    """0-based part index for a uniform ``draw`` in [0, 1), with probabilities ``weights / sum``."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and sum to more than 0")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(draw < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def label_splits(
    df: DataFrame, weights: Sequence[float], seed: int, label: str = "split_index", keys: Sequence[str] = FILE_ROW
) -> DataFrame:
    """Add the seeded part index of every row (one uniform draw per row)."""
    return df.withColumn("_draw", row_draw(seed, keys)).withColumn(label, split_index(F.col("_draw"), weights)).drop("_draw")


def split_shares(df: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """Row count and share of each part of a seeded split, from one grouped count."""
    labelled = label_splits(df, weights, seed)
    counts = labelled.groupBy("split_index").agg(F.count(F.lit(1)).alias("row_count"))
    # At most len(weights) rows reach this window.
    n = F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    return counts.select("split_index", "row_count", (F.col("row_count") / n).alias("share"))


def seeded_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str] = FILE_ROW) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling)."""
    return df.where(row_draw(seed, keys) < fraction)
