"""Similarity digests of documents from their statistically improbable byte windows.

Each window of 64 bytes has an entropy.  How rare that entropy is in the whole corpus ranks
the window, and windows that are the rarest of their neighbourhood often enough are the
document's features.  Every feature sets five bits of a Bloom filter of 256 bytes; after 160
features the next filter of the chain begins.  Two digests are compared filter by filter: the
bits they share beyond those expected by chance, as a part of the most they could share.
(The scheme follows Roussev, Data Fingerprinting with Similarity Digests.)

Texts of less than four windows' length have few such features or none, so all their windows of
8 bytes are features too.

Null texts count as empty.  Texts of fewer than 8 bytes are one feature, empty texts have no
feature and an empty digest, which resembles only empty digests.  Equal texts have equal
digests under the same rarity ranks.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import blocks, text_bytes

WINDOW = 64
SMALL_WINDOW = 8
SMALL_TEXT = 4 * WINDOW
NEIGHBOURS = 64
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
CLASSES = 1000
BLOCK = 256 << 10

_counts = np.arange(WINDOW + 1)
#: What a byte that occurs 0, 1, 2, ... times in a window takes from its entropy, in fixed point.
TAKEN = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 2**16).astype(np.int32)
FULL = int(TAKEN[WINDOW])


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy of every 64-byte window, as a number from 0 to CLASSES."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += same
        after[:-distance] += same
    n = len(data) - WINDOW + 1
    start = TAKEN[np.bincount(data[:WINDOW], minlength=256)].sum()
    step = np.diff(TAKEN)
    change = step[before[WINDOW:]].astype(np.int64) - step[after[: n - 1]]
    taken = np.r_[start, start + np.cumsum(change)]
    return ((FULL - taken) * CLASSES // FULL).astype(np.int16)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes of all texts, the classes of their windows (-1 across texts) and text bounds."""
    data, bounds = text_bytes(texts)
    pad = np.zeros(WINDOW, np.uint8)
    data, bounds = np.r_[pad, data, pad], bounds + WINDOW
    classes = entropy_classes(data)
    inside = np.zeros(len(classes) + 1, np.int32)
    long = np.diff(bounds) >= WINDOW
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - WINDOW + 1, -1)
    classes[np.cumsum(inside[:-1]) == 0] = -1
    return data, classes, bounds


def rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank the entropy classes by how many windows of all documents have them, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), BLOCK):
                classes = _joined(block)[1]
                total += np.bincount(classes[classes >= 0], minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES + 1)), pa.array(total)], ["class", "windows"])

    counted = docs.select("text").mapInArrow(count, "class bigint, windows bigint")
    rows = counted.groupBy("class").agg(F.sum("windows").alias("windows")).collect()
    windows = np.zeros(CLASSES + 1, np.int64)
    for row in rows:
        windows[row["class"]] = row["windows"]
    ranks = np.zeros(CLASSES + 1, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(CLASSES + 1)
    return ranks.tolist()


def _small_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of 8 bytes in small texts, and the number of the text of each."""
    sizes = np.diff(bounds)
    counts = np.where(sizes < SMALL_TEXT, np.maximum(sizes - SMALL_WINDOW + 1, 0), 0)
    owners = np.repeat(np.arange(len(sizes)), counts)
    places = np.arange(len(owners)) + (bounds[:-1] - np.cumsum(counts) + counts)[owners]
    hashes = np.lib.stride_tricks.sliding_window_view(data, SMALL_WINDOW)[places].view(np.uint64).ravel()
    for _ in range(2):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes, owners


def features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of texts without nulls, and the number of the text of each."""
    data, classes, bounds = _joined(texts)
    places = np.arange(len(classes))
    order = np.where(classes < 0, CLASSES + 1, ranks[classes]) * len(classes) + places
    width = 1
    while width < NEIGHBOURS:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    rarest = order % len(classes)
    first = np.flatnonzero(np.r_[True, rarest[1:] != rarest[:-1]])
    popular = np.diff(np.r_[first, len(rarest)]) >= POPULAR
    chosen = rarest[first[popular]]
    chosen = chosen[classes[chosen] >= 0]
    parts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view(np.uint64)
    hashes = np.zeros(len(chosen), np.uint64)
    for part in parts.T:
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    owners = np.searchsorted(bounds, chosen, "right") - 1
    small, small_owners = _small_features(data, bounds)
    owners, hashes = np.r_[owners, small_owners], np.r_[hashes, small]
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & ~np.isin(np.arange(len(sizes)), owners))
    whole = [xxhash.xxh3_64_intdigest(data[bounds[i] : bounds[i + 1]].tobytes()) for i in short]
    owners, hashes = np.r_[owners, short], np.r_[hashes, np.array(whole, np.uint64)]
    turn = np.argsort(owners, kind="stable")
    return hashes[turn], owners[turn]


def digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """The digest of every text: its filters in base64."""
    result = []
    for block in blocks(texts, BLOCK):
        hashes, owners = features(block, ranks)
        counts = np.bincount(owners, minlength=len(block))
        filters = -(-counts // FILTER_FEATURES)
        ends = np.cumsum(filters)
        ordinal = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
        home = (ends - filters)[owners] + ordinal // FILTER_FEATURES
        bits = np.zeros((int(ends[-1]), FILTER_BITS), np.uint8)
        for i in range(FEATURE_BITS):
            bits[home, (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = 1
        packed = np.packbits(bits, axis=1)
        result += [base64.b64encode(packed[b - n : b]).decode() for b, n in zip(ends.tolist(), filters.tolist(), strict=True)]
    return result


@lru_cache(maxsize=1024)
def _filters(digest: str) -> list[tuple[int, int]]:
    data, size = base64.b64decode(digest), FILTER_BITS // 8
    filters = [int.from_bytes(data[i : i + size]) for i in range(0, len(data), size)]
    return [(f, f.bit_count()) for f in filters]


def likeness(one: str, other: str) -> float:
    """Likeness of two digests from 0 to 1: the mean of each filter's best match in the longer one."""
    if one == other:
        return 1.0
    short, long = sorted((_filters(one), _filters(other)), key=len)
    if not short:
        return 0.0
    total = weight = 0.0
    for bits, n in short:
        best = 0.0
        for others, m in long:
            chance, most = n * m / FILTER_BITS, min(n, m)
            best = max(best, ((bits & others).bit_count() - chance) / (most - chance))
        total, weight = total + best * n, weight + n
    return min(1.0, max(0.0, total / weight))


def digest_column(text: Column, ranks: list[int]) -> Column:
    table = np.array(ranks, np.int64)

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(digests(texts, table), pa.string())

    return digest(text)


def likeness_column(one: Column, other: Column) -> Column:
    """Likeness of two columns of digests."""

    @F.arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(likeness, one.to_pylist(), other.to_pylist()), pa.float64())

    return alike(one, other)
