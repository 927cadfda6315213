"""Counting pairs of items that share a group, such as products on one invoice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of more items than this are split over several tasks.
PART = 256

#: Pairs that a task counts together before it hands on their sums, and those it lists at once.
COUNTED = 1 << 24
LISTED = 1 << 20


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs whose sizes add up to `most` at most, or that hold one element."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        begun = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begun + most, "right")))
        yield start, stop
        start = stop


def _pairs(sets: pa.Table | pa.RecordBatch) -> np.ndarray:
    """How many pairs each row holds: those within `items`, or of each of them with each of `others`."""
    n, m = (pc.list_value_length(sets[c]).to_numpy().astype(np.int64) for c in ("items", "others"))
    return np.where(sets["within"].to_numpy(zero_copy_only=False), n * (n - 1) // 2, n * m)


def _count(sets: pa.Table) -> pa.Table:
    """The distinct pairs of all rows, the lesser item first, and how often each occurs."""
    lists = [sets[c].combine_chunks() for c in ("items", "others")]
    n, m = (pc.list_value_length(column).to_numpy().astype(np.int64) for column in lists)
    coded = pa.concat_arrays([column.flatten() for column in lists]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    distinct = coded.dictionary.take(order)
    rank = np.empty(len(order), np.uint64)
    rank[order.to_numpy()] = np.arange(len(order))
    codes = rank[coded.indices.to_numpy()]
    # Item i meets the items from first[i] up to last[i].
    row, end, other_end = np.repeat(np.arange(len(n)), n), np.cumsum(n), n.sum() + np.cumsum(m)
    within = sets["within"].to_numpy()[row]
    first = np.where(within, np.arange(len(row)) + 1, (other_end - m)[row])
    met = np.where(within, end[row], other_end[row]) - first
    width = max(1, len(distinct))
    keys, filled = np.empty(met.sum(), np.min_scalar_type(width * width)), 0
    for a, b in _runs(met, LISTED):
        count = met[a:b]
        left = np.repeat(codes[a:b], count)
        right = codes[np.arange(len(left)) + np.repeat(first[a:b] - np.cumsum(count) + count, count)]
        keys[filled : filled + len(left)] = np.minimum(left, right) * np.uint64(width) + np.maximum(left, right)
        filled += len(left)
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    shared = np.diff(np.r_[starts, len(keys)])
    lesser, greater = np.divmod(keys[starts], width)
    unlike = lesser != greater
    ends = [distinct.take(pa.array(side[unlike])) for side in (lesser, greater)]
    return pa.table([*ends, pa.array(shared[unlike])], ["first", "second", "shared"])


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair counts of rows with `items`, `others` and `within`, summed over up to COUNTED pairs at a time."""
    waiting, held = [], 0
    for batch in batches:
        sizes = _pairs(batch)
        for a, b in _runs(sizes, COUNTED // 4):
            waiting.append(batch.slice(a, b - a))
            held += int(sizes[a:b].sum())
            if held >= COUNTED:
                yield from _count(pa.Table.from_batches(waiting)).to_batches(LISTED // 4)
                waiting, held = [], 0
    if waiting:
        yield from _count(pa.Table.from_batches(waiting)).to_batches(LISTED // 4)


def item_sets(items: DataFrame, group: str, item: str) -> DataFrame:
    """Each `group` with its distinct `items` as one array; null items are left out."""
    return items.groupBy(F.col(group).alias("group")).agg(F.collect_set(item).alias("items"))


def joint_counts(items: DataFrame, group: str, item: str, part: int = PART) -> DataFrame:
    """How many groups hold both of two items: first, second (the greater item) and shared.

    Items are moved once, into one array a group.  The array of a large group is cut into
    parts, and each pair of parts is dealt out as a row of its own: no row pairs more than
    ``part`` items with as many others, and the pairs of a large group are spread over tasks.
    Tasks add up the pairs of many groups before any are sent on.
    """
    sets = item_sets(items, group, item).where("group is not null")
    none = F.array().cast(sets.schema["items"].dataType)
    size, low, high = F.size("items"), F.col("low"), F.col("high")
    small = sets.where(size <= part).select("items", none.alias("others"), F.lit(True).alias("within"))
    large = (
        sets.where(size > part)
        .withColumn("low", F.explode(F.sequence(F.lit(1), size, F.lit(part))))
        .withColumn("high", F.explode(F.sequence(low, size, F.lit(part))))
        .select(
            "group", "low", "high",
            F.slice("items", low, part).alias("items"),
            F.when(low < high, F.slice("items", high, part)).otherwise(none).alias("others"),
        )
    )
    # With a number given, Spark doesn't put these short rows with many pairs together again.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = large.repartition(tasks, "group", "low", "high").select("items", "others", (low == high).alias("within"))
    kind = items.schema[item].dataType.simpleString()
    counted = small.union(dealt).mapInArrow(count_batches, f"first {kind}, second {kind}, shared bigint")
    return counted.groupBy("first", "second").agg(F.sum("shared").alias("shared"))
