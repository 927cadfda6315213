"""Connected components of links between numbered items, as a distributed union-find.

Every step replaces each item's links by links to its smallest neighbour, first for the
larger neighbours and then for the smaller ones (the "star" contraction of Kiveris et
al., Connected Components in MapReduce and Beyond).  The number of links never grows
beyond the first step, no item's neighbours are ever gathered in one place, and chains
shrink by a constant factor a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _contract(links: DataFrame) -> DataFrame:
    """One step over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).withColumn("low", F.least("a", "low"))
    larger = (
        both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    ).distinct()
    pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return (
        larger.join(_smallest_neighbour(larger), "a")
        .select(F.explode(pairs).alias("p"))
        .select("p.a", "p.b")
        .where("a != b")
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label the items of links (a bigint, b bigint) with their component's smallest item.

    Returns (item, root), one row for each item that is not itself the smallest of its
    component.  Loops and repeated links are allowed; no links give no rows.
    """
    links = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before, now = None, _digest(links)
    while now[0] and now != before:
        links = stored(_contract(links), "links")
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("item"), F.col("b").alias("root"))
