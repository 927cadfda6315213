"""Removal of lines that are nearly the same, across all documents.

Two lines are near copies when the Jaccard similarity of their sets of eight-character
shingles is at least the threshold.  Candidates come from MinHash signatures: shingles are
hashed once, the smallest hash of each of BANDS x ROWS bins forms the signature, and lines
that agree on a whole band meet in a bucket.  At similarity 0.8 a pair is found with
probability 0.99.  The exact similarity of lines that meet is then checked on their texts,
the links that remain form components, and of each component one line stays: the first by
doc_id and line number.

Every line that holds more than white space takes part; blank lines stay where they are.
Lines shorter than a shingle are near copies only of themselves.  Null texts stay null.
A row that repeats another in all columns is returned once.  A very long line is compared like any other.
Documents without a line left have an empty text.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.storage import stored
from quarry.llm.texts import blocks, text_bytes

SHINGLE = 8
BANDS = 9
ROWS = 4
PART = 256
COLUMNS = 4096
COMPARED = 1 << 18
REDUCED = 500
FILTER_BITS = 27

BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All lines with more than white space: their text's number, their number there, and themselves."""
    lines = pc.split_pattern(texts, "\n")
    owners, flat = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
    numbers = np.arange(len(flat)) - lines.offsets.to_numpy()[owners]
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    where = filled.to_numpy(zero_copy_only=False)
    return owners[where], numbers[where], flat.filter(filled)


def line_hashes(lines: pa.Array) -> np.ndarray:
    """XXH3 of every line, the line's identity from then on."""
    data, at = text_bytes(lines)
    data, at, digest = data.tobytes(), at.tolist(), xxhash.xxh3_64_intdigest
    return np.fromiter((digest(data[a:b]) for a, b in zip(at, at[1:], strict=False)), np.uint64, len(lines))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(32))


def _bin(values: np.ndarray, bins: int) -> np.ndarray:
    return (((values >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)).astype(np.int64)


def signatures(lines: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row of BANDS x ROWS values for each line."""
    values, bounds = shingle_values(lines)
    bins = BANDS * ROWS
    least = np.full(len(lines) * bins, EMPTY)
    lengths, starts = np.diff(bounds), np.arange(len(lines)) * bins
    np.minimum.at(least, np.repeat(starts, lengths) + _bin(values, bins), values)
    short = lengths < SHINGLE
    np.minimum.at(least, starts[short] + _bin(hashes[short], bins), hashes[short])
    return filled_bins(least.reshape(-1, bins))


def shingle_values(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the shingle that starts at each character, EMPTY where none does, and the lines' bounds."""
    data, offsets = text_bytes(lines)
    bounds = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    rolled = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    power, width = BASE, 1
    while width < SHINGLE:
        ahead = np.zeros_like(rolled)
        ahead[:-width] = rolled[width:]
        rolled = rolled + ahead * np.uint64(power)
        power, width = power * power % 2**64, width * 2
    lengths, values = np.diff(bounds), _mixed(rolled)
    for back in range(1, SHINGLE):
        values[bounds[1:][lengths >= back] - back] = EMPTY
    return values, bounds


def filled_bins(least: np.ndarray) -> np.ndarray:
    """Let empty bins borrow from the next full one, marked by the distance."""
    result, gaps = least.copy(), np.flatnonzero((least == EMPTY).any(axis=1))
    rows, bins = least[gaps], least.shape[1]
    done = rows.copy()
    for step in range(1, bins):
        ahead = np.roll(rows, -step, axis=1)
        take = (done == EMPTY) & (ahead != EMPTY)
        done[take] = ahead[take] + np.uint64(step * BASE % 2**64)
        if not (done == EMPTY).any():
            break
    result[gaps] = done
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number for each band of a signature, different from band to band."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = _mixed(keys * np.uint64(BASE) + signature[:, row::ROWS])
    return keys


def _line_table(docs: DataFrame) -> DataFrame:
    """Every line: doc_id, key (of the document), line_no, line (its hash) and its band keys."""

    @F.arrow_udf("array<struct<line_no:int,line:bigint,keys:array<bigint>>>")
    def listed(texts: pa.Array) -> pa.Array:
        parts, counts = [], []
        for block in blocks(texts):
            owners, numbers, lines = split_lines(block)
            hashes = line_hashes(lines)
            parts.append((numbers, hashes, band_keys(signatures(lines, hashes))))
            counts.append(np.bincount(owners, minlength=len(block)))
        if not parts:
            return pa.array([], pa.list_(pa.struct({"line_no": pa.int32(), "line": pa.int64(), "keys": pa.list_(pa.int64())})))
        numbers, hashes, keys = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys = pa.ListArray.from_arrays(
            pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.view(np.int64).ravel())
        )
        rows = pa.StructArray.from_arrays(
            [pa.array(numbers.astype(np.int32)), pa.array(hashes.view(np.int64)), keys], ["line_no", "line", "keys"]
        )
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(counts))], pa.int32()), rows)

    return docs.select("doc_id", "key", listed("text").alias("lines")).select("doc_id", "key", F.inline("lines"))


def _wanted_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The texts of the given lines and possibly of more: (line, text), each once.

    A bit array of fixed size tells the tasks which lines to pass on.
    """
    place = F.col("line").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(31)).cast("int"))
    words = lines.groupBy(F.shiftright(place, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    wanted = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    wanted[words["at"].to_numpy()] = words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.arrow_udf("array<struct<line:bigint,text:string>>")
    def found(texts: pa.Array) -> pa.Array:
        result = []
        for block in blocks(texts):
            owners, _, lines = split_lines(block)
            hashes = line_hashes(lines)
            place = hashes & np.uint64((1 << FILTER_BITS) - 1)
            hit = np.flatnonzero(shared.value[place >> np.uint64(5)] >> (place & np.uint64(31)) & np.uint64(1))
            rows = [[] for _ in range(len(block))]
            chosen = lines.take(pa.array(hit)).to_pylist()
            for owner, line, text in zip(owners[hit].tolist(), hashes[hit].view(np.int64).tolist(), chosen, strict=True):
                rows[owner].append({"line": line, "text": text})
            result += rows
        return pa.array(result, pa.list_(pa.struct({"line": pa.int64(), "text": pa.string()})))

    return docs.select(F.inline(found("text"))).dropDuplicates(["line"])


def shingle_sets(lines: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each line; a shorter line is one shingle."""
    values, bounds = shingle_values(lines)
    short = np.flatnonzero(np.diff(bounds) < SHINGLE)
    whole = dict(zip(short.tolist(), line_hashes(lines.take(pa.array(short))), strict=True))
    bounds = bounds.tolist()
    return [
        np.array([whole[i]], np.uint64) if i in whole else np.unique(values[a : b - SHINGLE + 1])
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
    ]


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least the threshold, as a table of all pairs."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owners, flat = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True)[1]
    shared = np.bincount(flat) > 1
    owners, flat = owners[shared[flat]], (np.cumsum(shared) - 1)[flat[shared[flat]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        here = (flat >= start) & (flat < start + COLUMNS)
        has = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        has[owners[here], flat[here] - start] = 1
        common += has @ has.T
    np.fill_diagonal(common, sizes)
    return common >= threshold * (sizes[:, None] + sizes - common)


def similar_links(sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect the same lines as all pairs of at least the threshold would."""
    similar, apart = similar_pairs(sets, threshold), np.ones(len(sets), bool)
    for seed in range(len(sets)):
        queue = [seed] if apart[seed] else []
        apart[seed] = False
        while queue:
            at = queue.pop()
            near = np.flatnonzero(similar[at] & apart).tolist()
            apart[near] = False
            queue += near
            yield from ((at, i) for i in near)


def _similar_lines(docs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between distinct lines (line, keys) that are near copies."""
    banded = lines.select("line", F.explode("keys").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor("line").alias("mixed"), F.min("line").alias("low"), F.max("line").alias("high"))
        .where("size > 1")
        .groupBy("size", "mixed", "low", "high")
        .agg(F.min("band").alias("band"))
        .select("band", "size")
    )
    members = stored(banded.join(buckets, "band"), "similar-lines")
    texts = _wanted_texts(docs, members)
    parts = F.ceil(F.col("size") / PART).cast("int")
    dealt = (
        members.join(texts, "line")
        .withColumn("own", F.pmod(F.xxhash64("line"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .groupBy("band", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list(F.struct("line", "text")).alias("lines"))
        .select("lines")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, groups = [], batch.column(0)
            ends = np.cumsum(groups.value_lengths().to_numpy())
            rows = groups.flatten()
            line, start = rows.field("line").to_numpy(), 0
            # So many groups at a time as have about COMPARED characters together.
            size = np.r_[0, np.cumsum(pc.binary_length(rows.field("text")).to_numpy())][ends]
            while start < len(ends):
                stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + COMPARED)))
                first = ends[start - 1] if start else 0
                sets = shingle_sets(rows.field("text").slice(first, ends[stop - 1] - first))
                for a, b in zip([first, *ends[start : stop - 1]], ends[start:stop], strict=True):
                    found += [(line[a + i], line[a + j]) for i, j in similar_links(sets[a - first : b - first], threshold)]
                start = stop
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def reduced_texts(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each document as `row`, the struct of its columns, its text after removal, and removed_lines.

    Documents are told apart by all their columns, so a row that repeats them all is returned once.
    """
    rows = docs.select("doc_id", "text", F.xxhash64(F.struct("*")).alias("key"), F.struct("*").alias("row"))
    place = F.struct("doc_id", "key", "line_no")
    lines = stored(
        _line_table(rows).groupBy("line").agg(F.min(place).alias("place"), F.first("keys").alias("keys")), "lines"
    )
    roots = components(_similar_lines(rows, lines, threshold)).withColumnRenamed("item", "line")
    stay = (
        lines.select("line", "place")
        .join(roots, "line", "left")
        .groupBy(F.coalesce("root", "line"))
        .agg(F.min("place").alias("place"))
        .groupBy("place.key")
        .agg(F.collect_list(F.struct("place.doc_id", "place.line_no")).alias("stay"))
    )

    result = pa.struct({"text": pa.string(), "removed": pa.int64()})

    @F.arrow_udf("struct<text:string,removed:bigint>")
    def reduced(texts: pa.Array, stay: pa.Array) -> pa.Array:
        parts = [pa.array([], result)]
        for start in range(0, len(texts), REDUCED):
            rows = []
            for text, kept in zip(texts.slice(start, REDUCED).to_pylist(), stay.slice(start, REDUCED).to_pylist(), strict=True):
                kept, before = set(kept or ()), (text or "").split("\n")
                after = [line for i, line in enumerate(before) if i in kept or not line.strip(" \t\n\v\f\r")]
                removed = len(before) - len(after)
                rows.append({"text": text if text is None or not removed else "\n".join(after) if kept else "", "removed": removed})
            parts.append(pa.array(rows, result))
        return pa.concat_arrays(parts)

    # Both the hash and the doc_id tell documents apart; joining by the hash alone moves texts once.
    own = F.filter("stay", lambda line: line["doc_id"].eqNullSafe(F.col("doc_id")))
    joined = rows.drop("text").join(stay, "key", "left").dropDuplicates(["key", "doc_id"])
    joined = joined.withColumn("new", reduced("row.text", F.transform(own, lambda line: line["line_no"])))
    return joined.select("row", F.col("new.text").alias("text"), F.col("new.removed").alias("removed_lines"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents with one line of each group of near copies left in the whole corpus.

    Keeps the columns of docs, with `text` reduced, and adds `removed_lines bigint`, in place of a
    column of that name.
    """
    own = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return reduced_texts(docs, threshold).select(*own, "removed_lines")


def keep_new_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that still have a line, or had none to lose, with the columns of docs.

    `text` and its length `n_chars` follow the removal; all other columns stay as they are.
    """
    left = reduced_texts(docs, threshold).where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
