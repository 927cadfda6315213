"""Join operators that need more than a single ``DataFrame.join`` call.

Spark picks the physical join (broadcast hash when one side's size is known
to be small, sort-merge otherwise; adaptive execution re-plans with runtime
sizes and splits skewed partitions).  These helpers only fix the logical shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_membership_join(
    left: DataFrame, array_column: str, right: DataFrame, right_key: str, element: str = "_element"
) -> DataFrame:
    """Pair each left row with every right row whose key occurs in the left array.

    An ``array_contains`` condition can only run as a nested-loop join.  Exploding
    the distinct elements turns it into an equi-join that Spark can hash or sort,
    and ``array_distinct`` keeps a repeated element from repeating the match.
    Null and empty arrays produce no rows.
    """
    exploded = left.select("*", F.explode(F.array_distinct(F.col(array_column))).alias(element))
    return exploded.join(right, exploded[element] == right[right_key], "inner").drop(element)


def has_match_flag(left: DataFrame, left_key: str, right: DataFrame, right_key: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether some right row has ``right_key == left_key``.

    The right side is reduced to its distinct keys first (partial aggregation
    runs before the shuffle), so however large it is only one row per key moves.
    Every left row is kept, repeated keys included.
    """
    keys = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_match_key")).distinct()
    joined = left.join(keys, left[left_key] == keys["_match_key"], "left")
    return joined.select(*[left[c] for c in left.columns], F.col("_match_key").isNotNull().alias(flag))
