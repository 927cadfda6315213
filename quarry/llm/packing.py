"""Packing documents into training sequences of bounded length by balanced partitioning.

Every document becomes token ids and a closing id.  Whole stretches of `capacity` tokens
fill a sequence of their own; what is left is cut into pieces of at most
`capacity / PIECES` tokens.  Pieces are dealt into groups of bounded size, and within a group the
Karmarkar-Karp differencing method spreads them over windows: the two partial partitions
that are most out of balance are merged, the heaviest window of one with the lightest of
the other, until one partition with nearly equal windows is left.  The number of windows
starts at the least possible and rises whenever a window exceeds the capacity.

Null and empty texts consist of the closing id alone.  Repeated rows are packed as often as
they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.texts import blocks, kept, split_words

PIECES = 4
WINDOWS = 128
REMEMBERED = 300_000
ENCODED_BYTES = 1 << 20

# Stands between words that are encoded together.
MARK = "\x01"
TOGETHER = 200

# A letter followed by punctuation, between which no token can lie.
WORD_END = r"([A-Za-z])([!-/:-@\[-`{-~])"


class WordEncoder:
    """Token ids of texts, one distinct word at a time.

    Fits tokenizers that drop white space and never join characters across it, nor a letter
    with the punctuation after it; then a text's ids are those of its words in order.  Words
    are remembered, and when there are too many, only those still in use.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        named = self.tokenizer.get_added_tokens_decoder().values()
        self.mark = self.encode(MARK)[-1]
        self.special = "|".join(re.escape(token.content) for token in named)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def words(self, words: list[str]) -> list[bytes]:
        """The 32-bit ids of each word."""
        found = list(map(self.known.get, words))
        if None not in found:
            return found
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}
        plain = [w for w in new if MARK not in w]
        for i in range(0, len(plain), TOGETHER):
            run = plain[i : i + TOGETHER]
            ids = self.encode(f" {MARK} ".join([*run, ""]))
            stops = (4 * np.flatnonzero(ids == self.mark)).tolist()
            raw = ids.tobytes()
            self.known.update((w, raw[a + 4 : b]) for w, a, b in zip(run, [-4, *stops[:-1]], stops, strict=True))
        self.known.update((w, self.encode(w).tobytes()) for w in new if MARK in w)
        return list(map(self.known.__getitem__, words))

    def texts(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by `end`, and where each text starts and the last ends."""
        whole = pc.match_substring_regex(texts, self.special, ignore_case=True)
        words = split_words(pc.if_else(whole, texts, pc.replace_substring_regex(texts, WORD_END, r"\1 \2")))
        codes, distinct = words.coded()
        ids = [*self.words(distinct.to_numpy(zero_copy_only=False).tolist()), np.uint32(end).tobytes()]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        codes = np.insert(codes, words.bounds[1:], len(ids) - 1)
        n = counts[codes]
        stop = np.cumsum(n)
        at = np.repeat((np.cumsum(counts) - counts)[codes] - (stop - n), n)
        bounds = np.zeros(len(texts) + 1, np.int64)
        bounds[1:] = stop[words.bounds[1:] + np.arange(len(texts))]
        return flat[at + np.arange(len(at))], bounds


def encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker."""
    return kept(WordEncoder, path)


def cut_points(length: int, capacity: int) -> list[int]:
    """Where to cut a document of `length` tokens: full sequences first, then smaller pieces."""
    full = length - length % capacity
    return [*range(0, full, capacity), *range(full, length, max(1, capacity // PIECES)), length]


def balance(sizes: list[int], windows: int) -> list[int]:
    """Spread items over windows by Karmarkar-Karp differencing; returns each item's window."""
    merged: list[tuple[int, int]] = []
    heap = []
    for i, size in enumerate(sizes):
        sums, holds = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], holds[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, holds))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, holds = heapq.heappop(heap)
        _, _, others, held = heapq.heappop(heap)
        sums, held = sums + others[::-1], held[::-1]
        both = np.flatnonzero((holds >= 0) & (held >= 0))
        new = np.maximum(holds, held)
        new[both] = np.arange(len(both)) + len(sizes) + len(merged)
        merged += zip(holds[both].tolist(), held[both].tolist(), strict=True)
        turn = np.argsort(-sums, kind="stable")
        sums = sums[turn] - sums[turn[-1]]
        heapq.heappush(heap, (-int(sums[0]), order, sums, new[turn]))
    window = [0] * (len(sizes) + len(merged))
    for w, item in enumerate(heap[0][3].tolist() if heap else []):
        if item >= 0:
            window[item] = w
    for i in range(len(merged) - 1, -1, -1):
        left, right = merged[i]
        window[left] = window[right] = window[len(sizes) + i]
    return window[: len(sizes)]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows for items of at most `capacity`, none filled beyond it."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = np.array(balance(sizes.tolist(), count), np.int64)
        if np.bincount(window, sizes, count).max(initial=0) <= capacity:
            return window
        count += 1


def _place(group: pa.Table, capacity: int) -> pa.Table:
    """Add sequence_id and offset to the pieces of one group."""
    order = np.argsort(group["piece"].to_numpy(), kind="stable")
    group = group.take(pa.array(order))
    sizes = group["length"].to_numpy()
    full = sizes == capacity
    window = np.zeros(len(sizes), np.int64)
    window[~full] = fill_windows(sizes[~full], capacity)
    window[full] = np.arange(full.sum()) + (window.max(initial=0) + 1)
    order = np.argsort(window, kind="stable")
    stops = np.cumsum(sizes[order])
    starts = stops - sizes[order]
    first = np.r_[True, np.diff(window[order]) > 0]
    offset = np.zeros(len(sizes), np.int64)
    offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    sequence = (group["group"].to_numpy() << 32) + window
    placed = group.drop_columns(["piece", "group"])
    return placed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, with_ids: bool) -> DataFrame:
    """The pieces of every document: doc_id, start, length, ids_crc32, doc_tokens and, if asked, ids."""
    layout = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(batch.column(1), ENCODED_BYTES, keep=True):
                ids, bounds = encoder(tokenizer).texts(block, end)
                rows, owners = [], []
                for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False), first):
                    cuts = cut_points(b - a, capacity)
                    rows += [(i, j - i, zlib.crc32(ids[a + i : a + j]), b - a) for i, j in zip(cuts, cuts[1:], strict=False)]
                    owners += [i] * (len(cuts) - 1)
                first += len(block)
                numbers = np.array(rows, np.int64).T
                columns = [batch.column(0).take(pa.array(owners)), *map(pa.array, numbers)]
                if with_ids:
                    stops = pa.array(np.r_[0, np.cumsum(numbers[1])].astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(stops, pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    layout += ", ids array<int>" * with_ids
    names = [column.split()[0] for column in layout.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, layout)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizers file, readable on every executor.  Returns one row
    for each piece: doc_id, start and length within the document, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, ids if asked for, sequence_id and offset.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end, with_ids)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / capacity / WINDOWS))
    layout = [f for f in pieces.schema.fields if f.name != "piece"]
    placed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in layout)

    def place(group: pa.Table) -> pa.Table:
        return _place(group, capacity)

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)).cast("bigint"))
        .groupBy("group")
        .applyInArrow(place, f"{placed}, sequence_id bigint, offset bigint")
    )
