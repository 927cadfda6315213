"""Ranks within groups that stay balanced when one group holds a large share of rows.

``rank().over(Window.partitionBy(g).orderBy(v))`` moves every row of a group
into one task and sorts it there; one customer-day holding a tenth of the
table would be a tenth of the job in a single task.  A row's rank only depends
on how many rows of its group have a larger value, so the work is done on the
histogram of (group, value) instead:

1. count rows per (group, value[, carried columns]) with map-side partial
   aggregation, which collapses hot groups before anything is shuffled;
2. rank with windows over that histogram, which is as large as the number of
   distinct values per group, not rows;
3. expand each histogram row back into as many output rows as it counts.
   Counts are cut into chunks of at most ``CHUNK_ROWS`` that are spread over
   tasks before expansion, so no task emits a hot group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def expand_counts(df: DataFrame, count: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count`` times and drop the count column (no rows for 0 or null).

    Every row first becomes ``ceil(count / chunk_rows)`` chunk rows, which are
    dealt round-robin over tasks; each chunk then expands in place.  The shuffle
    moves histogram-sized data, and no task expands more than its share of a
    hot row.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count)
    chunks = df.where(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk_rows))).alias("_c")
    )
    sizes = F.least(F.lit(chunk_rows).cast("long"), F.col("_n") - F.col("_c") * chunk_rows)
    spread = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), sizes.cast("int"))).alias("_i")).drop("_i")


def descending_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    carry: Sequence[str] = (),
    *,
    rank: str = "rank",
    dense_rank: str = "dense_rank",
    group_max: str | None = None,
    group_min: str | None = None,
    group_count: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """One row per input row with its rank and dense rank of ``value`` (descending,
    nulls last) within ``groups``, plus optional group max, min and non-null count.

    Output columns: groups, value, carry, then the requested measures.  Equal to
    ``rank()``/``dense_rank()``/``max``/``min``/``count`` over
    ``Window.partitionBy(groups).orderBy(desc_nulls_last(value))``.

    The rank is the running count of rows whose value is at least this one
    (a RANGE frame over the histogram) minus the rows tied with it, plus one.
    All windows share the partitioning by ``groups``, so the histogram is
    shuffled once for them.
    """
    groups, carry = list(groups), list(carry)
    hist = df.groupBy(*groups, value, *carry).agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last())
    at_least = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties = Window.partitionBy(*groups, value)
    whole = Window.partitionBy(*groups)
    measures = [
        (F.sum("_cnt").over(at_least) - F.sum("_cnt").over(ties) + 1).cast("int").alias(rank),
        F.dense_rank().over(order).cast("int").alias(dense_rank),
    ]
    if group_max:
        measures.append(F.max(value).over(whole).alias(group_max))
    if group_min:
        measures.append(F.min(value).over(whole).alias(group_min))
    if group_count:
        non_null = F.when(F.col(value).isNotNull(), F.col("_cnt")).otherwise(F.lit(0))
        measures.append(F.sum(non_null).over(whole).alias(group_count))
    counted = hist.select(*groups, value, *carry, *measures, "_cnt")
    return expand_counts(counted, "_cnt", chunk_rows)
