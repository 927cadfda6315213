"""Mixing document sources to target weights by weighted fair queueing.

Each source offers its documents in a fixed random order, up to REPEATS times over.  A
document's virtual finish time is the number of words its source has handed out up to and
including it, divided by the source's target.  Documents are taken in order of finish time
until the budget, the size of all documents together, is reached.  A source whose next document
was too long for what it still lacked then gives documents that fit, the longest first, so
every source ends near its target.

No source is ever gathered in one place: running totals are taken within slices of a source,
about as many slices as rows in a slice, and the slices' totals are added up first.  The
same holds for the order of finish times over all sources.

Null and empty texts have size zero and are never taken.  A null source is a source of its own.
Rows that repeat a doc_id and text count separately.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 3
CYCLE = 3

#: What sources still lack is filled in so many rounds; in each, so many documents of a source are considered.
FILLS = 4
CONSIDERED = 64


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add `target` to the table of sources (source, source_size, documents).

    Sources in code point order, null last, weigh 1, 2, 3 and so on over again.  They share the
    total by weight; none gets more than REPEATS times its size, and what is cut off is shared
    among the others.  A source reaches that limit exactly if it does so when all sources with a
    smaller limit per weight have been cut off.  One row per source goes through one window.
    """
    limit = F.lit(REPEATS) * F.col("source_size")
    ordered = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ordered.withColumn("weight", F.col("rank") % CYCLE + 1)
    everything = Window.orderBy(limit / F.col("weight"), "rank")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    left = F.sum("source_size").over(total) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    marked = weighted.withColumn("full", left * F.col("weight") >= limit * weights)
    rest = F.sum("source_size").over(total) - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(total), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(total)
    target = F.when(F.col("full"), limit.cast("double")).otherwise(rest * F.col("weight") / open_weight)
    return marked.withColumn("target", target).select("source", "source_size", "documents", "target")


def _running(parts: DataFrame, group: list[str], by: str) -> DataFrame:
    """Replace `amount` by `before`: the amounts of all smaller values of `by` in a group."""
    window = Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum("amount").over(window), F.lit(0))).drop("amount")


def _queued(items: DataFrame, sources: DataFrame) -> DataFrame:
    """Items in their sources' queues, cut into slices that grow in number and size alike."""
    offered = items.where("size > 0").withColumnRenamed("source", "_source")
    joined = offered.join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    share = F.col("turn") / F.lit(2.0**64) + 0.5
    return joined.withColumn("slice", F.floor(share * F.ceil(F.sqrt("documents"))))


def _finish_times(queued: DataFrame, slices: DataFrame) -> DataFrame:
    """Add `finish`, the virtual finish times of an item's repeats."""
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    placed = queued.join(slices.withColumnsRenamed({"source": "_source", "slice": "_slice"}), same)
    window = Window.partitionBy("source", "slice").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = F.col("before") + F.sum("size").over(window)
    times = [(served + F.lit(i) * F.col("source_size")) / F.col("target") for i in range(REPEATS)]
    return placed.withColumn("finish", F.array(*times)).drop("_source", "_slice", "before")


def _last_taken(timed: DataFrame, documents: int, budget: int) -> Column:
    """The finish time and turn of the last offer that fits the budget.

    If the first offer of the part where the budget runs out is too large for what is left, that
    is the last offer of the parts before.
    """
    time = F.col("time")
    offers = timed.select("size", "turn", F.explode("finish").alias("time")).withColumn(
        "part", F.floor(time / (time + 1) * F.lit(math.ceil(math.sqrt(documents))))
    )
    parts = _running(offers.groupBy("part").agg(F.sum("size").alias("amount")), [], "part")
    reached = parts.where(F.col("before") <= budget).orderBy(F.desc("part")).first()
    latest = F.max(F.struct("time", "turn")).alias("last")
    running = F.sum("size").over(Window.orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        offers.where(F.col("part") == reached["part"])
        .withColumn("total", running + reached["before"])
        .where(F.col("total") <= budget)
        .agg(latest)
        .first()["last"]
    )
    if last is None:
        last = offers.where(F.col("part") < reached["part"]).agg(latest).first()["last"]
    return F.struct(F.lit(last["time"]), F.lit(last["turn"]).cast("bigint"))


class Mix:
    """The plan of a mix of documents, from one pass over their texts."""

    def __init__(self, docs: DataFrame) -> None:
        self.items = stored(self._items(docs, ["doc_id"]), "mix-items")
        sizes = self.items.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents")
        )
        self.sources = stored(source_targets(sizes), "mix-sources")
        documents, budget = self.sources.agg(F.sum("documents"), F.sum("source_size")).first()
        amounts = _queued(self.items, self.sources).groupBy("source", "slice").agg(F.sum("size").alias("amount"))
        self.slices = stored(_running(amounts, ["source"], "slice"), "mix-slices")
        self.timed = stored(_finish_times(_queued(self.items, self.sources), self.slices), "mix-times")
        self.last = _last_taken(self.timed, documents, budget) if budget else None
        self.more = self._fitting() if budget else None

    @staticmethod
    def _items(docs: DataFrame, columns: list[str]) -> DataFrame:
        turn = F.xxhash64("doc_id", "text", F.lit("turn"))
        doc = F.struct(*(F.col(c) for c in columns))
        return docs.select(doc.alias("doc"), "source", word_count().alias("size"), turn.alias("turn"))

    def _taken(self, time: Column) -> Column:
        return F.struct(time, "turn") <= self.last

    def _fitting(self) -> DataFrame:
        """How much more often documents are taken, to fill what their sources lack: turn, more.

        Each round takes the longest documents that fit, which at least halves what is lacking.
        """
        times = F.size(F.filter("finish", self._taken))
        offers = self.timed.select("source", "size", "turn", "target", times.alias("times"))
        more = offers.select("turn", F.lit(0).alias("more")).limit(0)
        for _ in range(FILLS):
            used = offers.join(more, "turn", "left").withColumn("times", F.col("times") + F.coalesce("more", F.lit(0)))
            lacking = used.groupBy(F.col("source").alias("_source")).agg(
                (F.first("target") - F.sum(F.col("times") * F.col("size"))).alias("lacking")
            )
            fits = (F.col("times") < REPEATS) & (F.col("size") <= F.col("lacking"))
            longest = Window.partitionBy("source").orderBy(F.desc("size"), "turn")
            considered = (
                used.join(lacking, F.col("source").eqNullSafe(F.col("_source")))
                .where(fits)
                .withColumn("place", F.row_number().over(longest))
                .where(F.col("place") <= CONSIDERED)
            )
            total = F.sum("size").over(longest.rowsBetween(Window.unboundedPreceding, 0))
            chosen = considered.withColumn("total", total).where("total <= lacking").select("turn", F.lit(1).alias("more"))
            more = stored(more.unionByName(chosen).groupBy("turn").agg(F.sum("more").cast("int").alias("more")), "mix-more")
        return more

    def sizes(self) -> DataFrame:
        """One row per document: doc_id, source, size, source_size, target and words taken."""
        if self.last is None:
            none = self.items.select("doc.doc_id", "source", "size", F.lit(0).cast("bigint").alias("source_size"))
            return none.withColumns({"target": F.lit(0.0), "taken": F.lit(0).cast("bigint")})
        times = (F.size(F.filter("finish", self._taken)) + F.coalesce("more", F.lit(0))).cast("bigint")
        columns = ["source_size", "target"]
        taken = self.timed.join(self.more, "turn", "left").select("doc.doc_id", "source", "size", *columns, (times * F.col("size")).alias("taken"))
        empty = self.items.where("size = 0").withColumnRenamed("source", "_source")
        same = F.col("_source").eqNullSafe(F.col("source"))
        rest = empty.join(self.sources, same).select("doc.doc_id", "source", "size", *columns)
        return taken.unionByName(rest.withColumn("taken", F.lit(0).cast("bigint")))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The documents taken, as often as they are taken, in the order of the mix."""
        if self.last is None:
            return docs.limit(0)
        timed = _finish_times(_queued(self._items(docs, docs.columns), self.sources), self.slices)
        # What fills a gap comes at the end of the mix.
        fills = F.array_repeat(F.lit(1.0), F.coalesce("more", F.lit(0)))
        times = F.concat(F.filter("finish", self._taken), fills)
        offers = timed.join(self.more, "turn", "left").select("doc", "turn", F.explode(times).alias("time"))
        return offers.orderBy("time", "turn").select("doc.*")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed to their sources' targets; see Mix."""
    return Mix(docs).documents(docs)
