"""Column profiles and statistics.

Each profile is one scan with map-side partial aggregation, whatever the
number of columns: a single ``agg`` (plus, at most, a scalar subquery), or for
exact distinct counts one distinct over narrow (column, value) pairs.  Results
are tiny and are reshaped with ``stack``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(row: DataFrame, pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Turn a one-row frame of ``value`` columns into (label, value) rows."""
    args = [F.lit(len(pairs))]
    for label, col in pairs:
        args += [F.lit(label), F.col(col)]
    return row.select(F.stack(*args).alias(*names))


def _distinct_key(df: DataFrame, column: str) -> Column:
    """Text that is equal exactly when two values of ``column`` are the same value.

    Floating zeros are normalised (0.0 and -0.0 are one value, as in grouping),
    binary values are hex-encoded and nested values written as JSON.
    """
    kind = dict(df.dtypes)[column]
    c = F.col(column)
    if kind in ("double", "float"):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    if kind == "binary":
        return F.hex(c)
    if kind.startswith(("array", "struct", "map")):
        return F.to_json(c)
    return c.cast("string")


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None, *, approximate: bool = False) -> DataFrame:
    """Distinct values per column, a null counting as one more value.

    Exact counts unpivot every column into narrow (column, value) pairs and
    count distinct pairs, one shuffle of pre-deduplicated pairs for all columns.
    ``approximate`` uses HyperLogLog estimates in a single aggregate instead,
    with fixed memory per column for very wide or very large tables.
    """
    cols = list(columns or df.columns)
    if approximate:
        aggs: list[Column] = []
        for i, c in enumerate(cols):
            aggs.append(F.approx_count_distinct(c).alias(f"_d{i}"))
            aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"_n{i}"))
        one = df.agg(*aggs)
        totals = one.select(*[(F.col(f"_d{i}") + F.col(f"_n{i}")).cast("long").alias(f"_t{i}") for i in range(len(cols))])
        return _stack(totals, [(c, f"_t{i}") for i, c in enumerate(cols)], ("column_name", "distinct_values"))
    args: list[Column] = [F.lit(len(cols))]
    for c in cols:
        args += [F.lit(c), _distinct_key(df, c)]
    pairs = df.select(F.stack(*args).alias("column_name", "_value"))
    counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    # Every column gets a row, with 0 for an empty table.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(counts, "column_name", "left")
    return joined.select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def moments(column: str, prefix: str) -> list[Column]:
    """Mean, variances, deviations, population skewness and excess kurtosis, extremes.

    Shape measures are null when the variance is zero, as they are undefined.
    """
    c = F.col(column)
    spread = F.var_pop(c) > 0
    return [
        F.avg(c).alias(f"{prefix}mean"),
        F.var_pop(c).alias(f"{prefix}var_pop"),
        F.var_samp(c).alias(f"{prefix}var_samp"),
        F.stddev_pop(c).alias(f"{prefix}stddev_pop"),
        F.stddev_samp(c).alias(f"{prefix}stddev_samp"),
        F.when(spread, F.skewness(c)).alias(f"{prefix}skewness"),
        F.when(spread, F.kurtosis(c)).alias(f"{prefix}kurtosis"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
    ]


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows where both values are present.

    Null when either column is constant or fewer than two pairs exist, where
    the built-in aggregate would divide by zero.
    """
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    defined = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(defined, sxy / F.sqrt(sxx * syy))


def deviation_from_mean(df: DataFrame, column: str, mean: str = "mean", distance: str = "distance") -> DataFrame:
    """Add the overall mean of ``column`` and each row's (squared) distance from it.

    The mean is a scalar subquery: Spark computes it once and inlines the value,
    instead of joining or collecting it.
    """
    avg = df.select(F.avg(column)).scalar()
    d = F.col(column) - F.col(mean)
    return df.withColumn(mean, avg).withColumn(distance, d).withColumn(f"{distance}_squared", d * d)


def quantile_table(df: DataFrame, column: str, probabilities: Sequence[float], rel_error: float) -> DataFrame:
    """Approximate cut points with rank error at most ``rel_error * n``.

    The sketch is sized ten times finer than the stated error, so the bound
    holds with room to spare at a memory cost of a few thousand entries.
    """
    probs = sorted(set(probabilities))
    accuracy = int(math.ceil(10.0 / rel_error))
    cuts = df.agg(F.percentile_approx(column, [float(p) for p in probs], accuracy).alias("_cuts"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"), F.col("_cuts").alias("cut"))
    return cuts.select(F.inline(zipped)).select(
        F.col("probability").cast("double"), F.col("cut").cast("double")
    )


def approx_distinct_counts(df: DataFrame, column: str, rsds: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact distinct count beside HyperLogLog++ estimates at several target errors."""
    return df.agg(
        F.count_distinct(column).alias("exact_distinct"),
        *[F.approx_count_distinct(column, rsd).alias(n) for rsd, n in zip(rsds, names)],
    )


def contingency_table(df: DataFrame, row: str, column: str) -> DataFrame:
    """Counts of (row value, column value); nulls shown as 'null', empty cells 0.

    ``column`` should hold classes: each of its values becomes a column of the result.
    """
    values = df.select(F.coalesce(F.col(column).cast("string"), F.lit("null")).alias("_c")).distinct()
    labels = [r[0] for r in values.orderBy("_c").collect()]
    keyed = df.select(
        F.coalesce(F.col(row).cast("string"), F.lit("null")).alias(f"{row}_{column}"),
        F.coalesce(F.col(column).cast("string"), F.lit("null")).alias("_c"),
    )
    table = keyed.groupBy(f"{row}_{column}").pivot("_c", labels).count()
    return table.na.fill(0, subset=labels)
