"""Alignment of two tokenizers' tokens, and how often each pair of ids is linked in a corpus.

Both tokenizers encode each whole text.  Where a token of both ends at the same byte, a group of
tokens closes; tokens of a group are linked.  Most words recur, so texts are first cut into
windows at anchors: ends that both sides share and that a token marked by a space follows on
both sides.  A window's groups depend on its token ids alone and are remembered by them.

The byte-level tokenizer reads a text after one space, which the piece tokenizer adds itself.  A
text counts as tokenized only if the bytes of the tokens, joined, give that text on both sides;
otherwise, and if it is null or empty, it has no tokens, no groups and no links.  Very long texts
are aligned whole, and their links are counted, not listed one by one.  Repeated rows each count
as a document.  Only doc_id and text are read, so no other column can clash.  An empty table
gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.storage import stored
from quarry.llm.texts import blocks, kept

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Windows are forgotten when they take more than this.
REMEMBERED_BYTES = 48 << 20
#: So much text is encoded at once.
ENCODED_BYTES = 1 << 20
#: About so much text shares one table of counts.
COUNTED_BYTES = 16 << 20

#: Beyond so much white space in a row the faster of two equal encoders fails.
LONGEST_SPACE = 100_000

# How the byte-level vocabulary was cut into words before its merges were learned.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large binary column, and where each value starts and the last ends."""
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values between neighbouring bounds."""
    return np.diff(np.r_[0, np.cumsum(values)][bounds])


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the runs that begin at starts, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Vocabulary:
    """What the ids of one tokenizer spell."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.marked = np.array([t.startswith(b" ") for t in tokens])

    def verified(self, ids: list[list[int]], texts: list[bytes]) -> list[bool]:
        """Whether each text is what its ids spell."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()))
        data, at = _flat(self.tokens.take(flat))
        data, bounds = data.tobytes(), at[np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a:b] == text for a, b, text in zip(bounds, bounds[1:], texts, strict=False)]


class Aligner:
    """Aligns a byte-level BPE (a tokenizers file) with a piece tokenizer (a sentencepiece model)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        import sentencepiece
        import tiktoken

        self.byte_level = byte_level
        with open(byte_level, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte_of = _visible_bytes()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        spelled = {i: t for t, i in ranks.items()}
        self.left = Vocabulary([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.right = Vocabulary([
            bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ])
        self.width = max(len(self.left.tokens), len(self.right.tokens))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.width)], pa.large_binary())
        self.known: dict[bytes, tuple[int, int, bytes, bytes, bytes]] = {}
        self.held = 0

    @cached_property
    def spacious(self) -> Tokenizer:
        """An encoder for texts with long stretches of white space."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def left_ids(self, text: str) -> list[int]:
        """The byte-level ids of one text after a space."""
        if len(text) > LONGEST_SPACE and re.search(rf"\s{{{LONGEST_SPACE}}}", text):
            return self.spacious.encode(f" {text}", add_special_tokens=False).ids
        return self.encoding.encode_ordinary(f" {text}") if text else []

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text, none if they don't spell it."""
        left = [self.left_ids(text) for text in texts]
        right = self.pieces.encode(texts, num_threads=1)
        spelled = [f" {text}".encode() if text else b"" for text in texts]
        good = [a and b for a, b in zip(self.left.verified(left, spelled), self.right.verified(right, spelled), strict=True)]
        return [a if g else [] for a, g in zip(left, good, strict=True)], [b if g else [] for b, g in zip(right, good, strict=True)]

    def align(self, windows: list[bytes]) -> list[tuple[int, int, bytes, bytes, bytes]]:
        """Groups, links, groups as text, linked pairs and their numbers of links, for each window.

        A window is given as 32-bit numbers: how many left ids it has, these, and the right ids.
        A pair of ids is one number, the left id in its upper 32 bits and the right one in its lower.
        """
        size = np.fromiter(map(len, windows), np.int64, len(windows)) // 4
        flat = np.frombuffer(b"".join(windows), np.uint32).astype(np.int64)
        head = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(flat)) - head[owner]
        on_left, on_right = (place > 0) & (place <= flat[head][owner]), place > flat[head][owner]
        a, b = flat[on_left], flat[on_right]
        a_end, b_end = np.cumsum(self.left.lengths[a]), np.cumsum(self.right.lengths[b])
        ends = np.zeros(a_end[-1] + 1, np.int8)
        ends[a_end] = 1
        ends[b_end] += 1
        a_last, b_last = ends[a_end] == 2, ends[b_end] == 2
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        of = owner[on_right][b_last]
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)

        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = a + self.width * a_last
        written[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = b + 2 * self.width * b_last
        text, at = _flat(self.written.take(pa.array(written)))
        text, at = text.tobytes(), at[np.r_[0, np.cumsum(size - 1)]].tolist()

        # Within a group each distinct id is taken once, with its number of tokens.
        left, left_n = np.unique(a_group * self.width + a, return_counts=True)
        right, right_n = np.unique(b_group * self.width + b, return_counts=True)
        kinds = np.bincount(right // self.width)
        each = kinds[left // self.width]
        partner = _runs((np.cumsum(kinds) - kinds)[left // self.width], each)
        pairs = np.repeat(left % self.width << 32, each) | right[partner] % self.width
        links = np.repeat(left_n, each) * right_n[partner]
        cuts = (8 * np.r_[0, np.cumsum(np.bincount(of[np.repeat(left // self.width, each)], minlength=len(size)))]).tolist()
        pairs, links = pairs.tobytes(), links.tobytes()
        return list(zip(
            np.bincount(of, minlength=len(size)).tolist(),
            np.bincount(of, a_count * b_count, len(size)).astype(np.int64).tolist(),
            [text[i:j] for i, j in zip(at, at[1:], strict=False)],
            [pairs[i:j] for i, j in zip(cuts, cuts[1:], strict=False)],
            [links[i:j] for i, j in zip(cuts, cuts[1:], strict=False)],
            strict=True,
        ))

    def remembered(self, windows: list[bytes]) -> list[tuple[int, int, bytes, bytes, bytes]]:
        """What align() gives, computed once for each distinct window while memory lasts."""
        new = [w for w in windows if w not in self.known]
        if self.held > REMEMBERED_BYTES:
            self.known = {w: self.known[w] for w in windows if w in self.known}
            self.held = 0
        if new:
            found = self.align(new)
            self.known.update(zip(new, found, strict=True))
            self.held += sum(400 + len(w) + len(f[2]) + 2 * len(f[3]) for w, f in zip(new, found, strict=True))
        return [self.known[w] for w in windows]

    def texts(self, texts: pa.Array) -> list[pa.Array]:
        """Columns for each text: left tokens, right tokens, groups, links, groups as text, pairs, their links."""
        left, right = self.encode(texts.to_pylist())
        a_n, b_n = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (left, right))
        a = np.fromiter(chain.from_iterable(left), np.int64, a_n.sum())
        b = np.fromiter(chain.from_iterable(right), np.int64, b_n.sum())
        bounds = np.r_[0, np.cumsum(a_n)]
        if not len(a):
            nothing = pa.array(np.zeros(len(texts), np.int64))
            none = pa.array([[]] * len(texts), pa.list_(pa.int64()))
            return [nothing, nothing, nothing, nothing, pa.array([""] * len(texts)), none, none]

        # Anchors, where a window starts: shared ends before tokens that a space marks on both sides.
        a_start = np.cumsum(self.left.lengths[a]) - self.left.lengths[a]
        b_start = np.cumsum(self.right.lengths[b]) - self.right.lengths[b]
        marks = np.zeros(a_start[-1] + self.left.lengths[a[-1]], np.int8)
        marks[a_start[self.left.marked[a]]] = 1
        marks[b_start[self.right.marked[b]]] += 1
        a_first, b_first = np.flatnonzero(marks[a_start] == 2), np.flatnonzero(marks[b_start] == 2)
        a_size, b_size = np.diff(np.r_[a_first, len(a)]), np.diff(np.r_[b_first, len(b)])

        # Each window as its number of left ids, the left ids and the right ids.
        head = a_first + b_first + np.arange(len(a_first))
        flat = np.zeros(len(a) + len(b) + len(head), np.uint32)
        flat[head] = a_size
        flat[_runs(head + 1, a_size)] = a
        flat[_runs(head + 1 + a_size, b_size)] = b
        at = pa.py_buffer(4 * np.r_[head, len(flat)].astype(np.int64))
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(head), [None, at, pa.py_buffer(flat)]).dictionary_encode()
        codes = coded.indices.to_numpy()
        groups, links, written, pairs, of_pair = zip(*self.remembered(coded.dictionary.to_pylist()), strict=True)

        windows = np.searchsorted(a_first, bounds)
        text, at = _flat(pa.array(written, pa.large_binary()).take(coded.indices))
        ends = at[windows]
        closing = np.zeros(len(text), bool)
        closing[ends[1:][a_n > 0] - 1] = True
        ends -= np.r_[0, np.cumsum(a_n > 0)]
        wide = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(text[~closing]))

        # Each distinct window of a text, how often it stands there, and the pairs that it links.
        owner = np.repeat(np.arange(len(texts)), np.diff(windows))
        inside, often = np.unique(owner * len(groups) + codes, return_counts=True)
        count = np.fromiter(map(len, pairs), np.int64, len(pairs)) // 8
        each = count[inside % len(groups)]
        taken = _runs((np.cumsum(count) - count)[inside % len(groups)], each)
        distinct, number = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
        key = np.repeat(inside // len(groups), each) * len(distinct) + number[taken]
        links_of = np.repeat(often, each) * np.frombuffer(b"".join(of_pair), np.int64)[taken]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        lists = pa.array(np.searchsorted(key[first] // len(distinct), np.arange(len(texts) + 1)).astype(np.int32))
        return [
            pa.array(a_n),
            pa.array(b_n),
            pa.array(_sums(np.array(groups)[codes], windows)),
            pa.array(_sums(np.array(links)[codes], windows)),
            wide,
            pa.ListArray.from_arrays(lists, pa.array(distinct[key[first] % len(distinct)])),
            pa.ListArray.from_arrays(lists, pa.array(np.add.reduceat(links_of[order], first))),
        ]


ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pairs array<bigint>, pair_links array<bigint>, part bigint"
)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every text of docs (doc_id, text).

    The paths name a byte-level BPE in the tokenizers format and a sentencepiece model, both
    readable on every executor.  Returns for each document n_a and n_b (tokens of either),
    n_groups, n_links, groups (the ids as `a1,a2|b1;a3|b2,b3`), pairs (the distinct linked ids,
    the left one in the upper 32 bits), pair_links (their links, in the same order) and part, a
    number that texts of together some megabytes share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            start = 0
            for block in blocks(batch.column(1), ENCODED_BYTES, keep=True):
                columns = kept(Aligner, byte_level, pieces).texts(block)
                columns[4] = pc.cast(columns[4], pa.string())
                ids = batch.column(0).slice(start, len(block))
                start += len(block)
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(np.full(len(block), part))], names)
                seen += block.nbytes
                if seen > COUNTED_BYTES:
                    part, seen = part + 1, 0

    names = [column.split()[0] for column in ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast(LongType()), "text").mapInArrow(run, ALIGNED)


def count_links(in_part: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: pair, documents, and best, whether no
    other pair with the same left id has more."""
    counted = in_part.groupBy("pair").agg(F.sum("documents").alias("documents"))
    left = F.shiftright("pair", 32)
    top = counted.groupBy(left.alias("left")).agg(F.max("documents").alias("most"))
    joined = counted.withColumn("left", left).join(top, "left")
    return joined.select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents n_best and count_sum, and drop their pairs.

    A link counts towards n_best if its pair is found in no fewer documents than any other with
    the same left id; count_sum adds up, over all links, the documents that have the pair.
    Counts travel by the parts of align_documents: each part gets every count that it needs
    once, however common a pair is.
    """
    aligned = stored(aligned, "aligned")
    in_part = stored(
        aligned.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair").agg(F.count("*").alias("documents")),
        "pairs",
    )
    needed = in_part.select("part", "pair").join(count_links(in_part), "pair")
    own = [f for f in aligned.schema.fields if f.name not in ("pairs", "pair_links", "part")]
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own)

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        pair = counts["pair"].to_numpy()
        order = np.argsort(pair)
        documents, best = counts["documents"].to_numpy()[order], counts["best"].to_numpy()[order]
        docs = docs.combine_chunks()
        lists = [docs[name].combine_chunks() for name in ("pairs", "pair_links")]
        bounds = np.r_[0, np.cumsum(pc.list_value_length(lists[0]).to_numpy())]
        pairs, links = (column.flatten().to_numpy() for column in lists)
        at = np.searchsorted(pair[order], pairs)
        sums = [_sums(links * column[at], bounds) for column in (best, documents)]
        found = docs.select([f.name for f in own])
        return found.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return aligned.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(
        look_up, f"{layout}, n_best bigint, count_sum bigint"
    )
