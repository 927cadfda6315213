"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit k is set when it is set in more than half of
the XXH64 hashes of the document's word shingles.  Documents whose fingerprints differ in
at most `radius` bits are linked, and linked documents form one component.

Fingerprints are compared within buckets.  The 64 bits fall into `radius + kept` blocks;
two fingerprints within the radius agree on at least `kept` whole blocks, so bucketing by
every choice of `kept` blocks finds every link.  A bucket's fingerprints are stored as bit
planes, one long integer for each bit position.  One pass over the planes updates the
distances to all of them at once in carry-save counters, and stops as soon as every
distance exceeds the radius.  Large buckets are dealt out as pairs of bounded parts, which
together still compare everything with everything.

Null and empty texts have fingerprint zero and are linked like any other; texts with fewer
words than a shingle count as one shingle.  Repeated rows share a fingerprint.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.storage import stored
from quarry.llm.texts import blocks, split_words

BITS = 64
SEED = 42
PART = 2048


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash fingerprints of texts as unsigned 64-bit numbers."""
    found = [np.zeros(0, np.uint64)]
    for block in blocks(texts, 1 << 20):
        words = split_words(block, lower=True)
        counts = np.diff(words.bounds)
        n = np.where(counts, np.maximum(counts - shingle + 1, 1), 0)
        prints = np.zeros(len(block), np.uint64)
        if n.any():
            ends = np.cumsum(n)
            first = np.repeat(words.bounds[:-1] - (ends - n), n) + np.arange(ends[-1])
            last = np.minimum(first + shingle, np.repeat(words.bounds[1:], n))
            data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
            spans = zip(words.at[first].tolist(), (words.at[last] - 1).tolist(), strict=True)
            hashes = np.fromiter((digest(data[a:b], SEED) for a, b in spans), np.uint64, ends[-1])
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            some = n > 0
            ones = np.add.reduceat(bits, (ends - n)[some], axis=0, dtype=np.int64)
            majority = 2 * ones > n[some, None]
            prints[some] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
        found.append(prints)
    return np.concatenate(found)


class BitPlanes:
    """Fingerprints stored by bit position: bit i of plane k is bit k of fingerprint i."""

    def __init__(self, prints: np.ndarray) -> None:
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in rows]
        self.all = (1 << len(prints)) - 1

    def near(self, probe: int, radius: int, among: int) -> int:
        """The set, as bits, of fingerprints of `among` that differ from probe in `radius` bits at most."""
        width = radius.bit_length() or 1
        start = (1 << width) - 1 - radius
        counter = [self.all if start >> j & 1 else 0 for j in range(width)]
        left = among
        for k, plane in enumerate(self.planes):
            carry = plane ^ self.all if probe >> k & 1 else plane
            for j in range(width):
                counter[j], carry = counter[j] ^ carry, counter[j] & carry
            left &= ~carry
            if not left:
                break
        return left


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within the radius would."""
    planes = BitPlanes(prints)
    apart, values = planes.all, prints.tolist()
    while apart:
        seed = apart.bit_length() - 1
        apart ^= 1 << seed
        queue = [seed]
        while queue and apart:
            at = queue.pop()
            near = planes.near(values[at], radius, apart)
            apart &= ~near
            while near:
                other = near.bit_length() - 1
                near ^= 1 << other
                queue.append(other)
                yield at, other


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_masks(radius: int, kept: int) -> list[int]:
    """Masks of every choice of `kept` among `radius + kept` blocks of bits."""
    edges = np.linspace(0, BITS, radius + kept + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, kept)]


def fingerprint_links(prints: DataFrame, radius: int, kept: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print bigint) within the radius."""
    keys = [
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(bucket_masks(radius, kept))
    ]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    own = F.pmod(F.xxhash64("print"), parts)
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = (
        keyed.join(sizes, ["mask", "bits"])
        .select("mask", "bits", "print", own.alias("own"), other.alias("other"))
        .groupBy("mask", "bits", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found = batch.column(0), []
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            flat = flat.astype(np.int64)
            for a, b in zip(ends - ends[0], ends[1:] - ends[0], strict=False):
                group = flat[a:b]
                found += [(a + i, a + j) for i, j in spanning_links(group.view(np.uint64), radius)]
            pairs = flat[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def with_fingerprint(docs: DataFrame, shingle: int, name: str = "print") -> DataFrame:
    """Documents with one more column: the fingerprint of `text` as a signed number."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    return docs.withColumn(name, simhash("text"))


def fingerprint_components(prints: DataFrame, radius: int) -> DataFrame:
    """From (doc_id, print) rows, one row for each fingerprint: (print, component_id).

    component_id is the smallest doc_id of all documents that links reach.
    """
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(fingerprint_links(nodes, radius)).withColumnRenamed("item", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(lowest, "root").select("print", "component_id")


def near_duplicate_documents(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id."""
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"), "simhash")
    return prints.join(fingerprint_components(prints, radius), "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest doc_id.

    Columns stay as they are.  Rows that repeat the kept document's doc_id and fingerprint go
    too; a document without doc_id stays only where its component has no other.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    marked = stored(with_fingerprint(rows, shingle, "_print").drop("text"), "simhash")
    prints = marked.select("doc_id", F.col("_print").alias("print"))
    labelled = fingerprint_components(prints, radius).withColumnRenamed("component_id", "_component")
    firsts = (
        prints.groupBy("print")
        .agg(F.min("doc_id").alias("_id"))
        .join(labelled, "print")
        .where(F.col("_id").eqNullSafe(F.col("_component")))
        .groupBy("_component")
        .agg(F.min("print").alias("_print"))
    )
    same = marked["doc_id"].eqNullSafe(firsts["_component"]) & (marked["_print"] == firsts["_print"])
    return marked.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "_print"]).select("row.*")
