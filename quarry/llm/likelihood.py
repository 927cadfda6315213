"""Document probabilities under a language model of words and subwords.

A document is a sequence of lower-case words and an end mark.  A word's probability sums over
every way to write it with an existing subword vocabulary: a forward recursion in log space
runs over the lattice of all segmentations.  Words seen in training
are also pieces of their own, with a weight close to their frequency; what absolute
discounting takes from them is left to the subwords, so that unseen words share it.

The vocabulary is never trained.  Its pieces are first scored by how often the vocabulary's own
tokenizer uses them in the distinct training words, then by how often they are expected in a
segmentation drawn under these scores (expectation maximisation).

Texts keep to a language and a subject, so words return: after i words of a text, the next one
comes with weight MEMORY from the model and with weight i from the words so far.

Word counts cover all documents.  Scores of the most frequent words go to every task as a
table of bounded size, and only the rest of the words are joined, so no join key is frequent.

Null texts count as empty and consist of the end mark.  Repeated rows are scored separately.
Without any training document every word scores by subwords alone.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.texts import blocks, split_words

FREQUENT = 1 << 20
SMOOTHING = 0.5
ROUNDS = 1
FLOOR = 0.01
MEMORY = 1000.0
BASE = np.uint64(0x9E3779B97F4A7C15)
GATHERED = 1 << 19
END = "</w>"


#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order,
#: as the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(OTHERS)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of a byte-level vocabulary stands for."""
    return bytes(BYTES[c] for c in piece.removesuffix(END))


class Lattice:
    """Probabilities of words as sums over their segmentations.

    Pieces have one score inside a word and another at its end; both together sum to one.
    """

    def __init__(self, pieces: list[bytes], inside: np.ndarray, final: np.ndarray) -> None:
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.longest = keys[self.order], max(map(len, pieces))
        self.weigh(inside, final)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self._slot(keys)] = True

    def weigh(self, inside: np.ndarray, final: np.ndarray) -> None:
        """Score the pieces by their probabilities, in the order in which they were given."""
        self.inside, self.final = (np.r_[np.log(x)[self.order], -np.inf] for x in (inside, final))

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(BASE) + byte + 1) % 2**64
        return key

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * BASE >> np.uint64(44)).astype(np.int64)

    def _entries(self, keys: np.ndarray) -> np.ndarray:
        """Where the pieces with these keys are scored; the last place means no such piece."""
        found = np.full(keys.shape, len(self.keys))
        maybe = self.likely[self._slot(keys)]
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[maybe] = np.where(self.keys[at] == wanted, at, len(self.keys))
        return found

    def _arcs(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length the entries of the pieces that start at each place of each word."""
        n = words.shape[1]
        symbols, keys = words.astype(np.uint64) + np.uint64(1), np.zeros(words.shape, np.uint64)
        entries = []
        for length in range(1, min(n, self.longest) + 1):
            keys = keys[:, : n - length + 1] * BASE + symbols[:, length - 1 :]
            entries.append(self._entries(keys))
        return entries

    def _forward(self, arcs: list[np.ndarray], n: int) -> np.ndarray:
        """Log probabilities of all ways to write the first 0, 1, ..., n bytes of words."""
        total = np.zeros((n + 1, len(arcs[0])))
        for end in range(1, n + 1):
            scores = self.final if end == n else self.inside
            total[end] = _log_sum([
                total[end - length] + scores[arcs[length - 1][:, end - length]]
                for length in range(1, min(end, self.longest) + 1)
            ])
        return total

    def _expected(self, arcs: list[np.ndarray], n: int, uses: np.ndarray) -> None:
        """Add the expected uses of every piece inside and at the end of words."""
        total, rest = self._forward(arcs, n), np.zeros((n + 1, len(arcs[0])))
        for start in range(n - 1, -1, -1):
            ways = []
            for length in range(1, min(n - start, self.longest) + 1):
                last = start + length == n
                entry = arcs[length - 1][:, start]
                ways.append((self.final if last else self.inside)[entry] + rest[start + length])
                share = np.exp(total[start] + ways[-1] - total[n])
                uses[int(last)] += np.bincount(entry, share, uses.shape[1])
            rest[start] = _log_sum(ways)

    def _groups(self, words: pa.Array) -> Iterator[tuple[np.ndarray, int, list[np.ndarray]]]:
        """Words of one length at a time: their numbers, the length and their arcs."""
        data = np.frombuffer(words.buffers()[2], np.uint8)
        at = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        lengths = np.diff(at)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            n = int(lengths[group[0]])
            step = max(1, (1 << 20) // (n * min(n, self.longest)))
            for i in range(0, len(group), step):
                some = group[i : i + step]
                yield some, n, self._arcs(data[at[some][:, None] + np.arange(n)])

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Natural logarithms of the probabilities of words of one byte or more."""
        result = np.zeros(len(words))
        for some, n, arcs in self._groups(words):
            result[some] = self._forward(arcs, n)[n]
        return result

    def expected_uses(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected inside and at the end of the words, if each occurs once."""
        uses = np.zeros((2, len(self.keys) + 1))
        for _, n, arcs in self._groups(words):
            self._expected(arcs, n, uses)
        result = np.zeros((2, len(self.keys)))
        result[:, self.order] = uses[:, :-1]
        return result


def _log_sum(ways: list[np.ndarray]) -> np.ndarray:
    table = np.stack(ways)
    most = table.max(axis=0)
    most[most == -np.inf] = 0
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(table - most).sum(axis=0))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into tables of some 100,000 rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 100_000:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def word_counts(docs: DataFrame) -> DataFrame:
    """From (text, held_out): each word, its count in training texts and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def summed() -> pa.Table:
            table = pa.concat_tables(held).group_by("word").aggregate([("trained", "sum"), ("total", "sum")])
            return table.rename_columns(["word", "trained", "total"])

        for batch in batches:
            start = 0
            for block in blocks(batch.column(0)):
                out = batch.column(1).slice(start, len(block)).to_numpy(zero_copy_only=False).astype(bool)
                start += len(block)
                words = split_words(block, lower=True)
                codes, distinct = words.coded()
                train = np.bincount(codes[~out[words.owners()]], minlength=len(distinct))
                total = np.bincount(codes, minlength=len(distinct))
                word = pc.binary_slice(distinct.cast(pa.binary()), 0, -1).cast(pa.string())
                held.append(pa.table({"word": word, "trained": train, "total": total}))
            if sum(t.num_rows for t in held) > GATHERED:
                held = [summed()]
                if held[0].num_rows > GATHERED // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from summed().to_batches()

    counted = docs.select("text", "held_out").mapInArrow(count, "word string, trained bigint, total bigint")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def fitted_lattice(words: DataFrame, tokenizer: str) -> Lattice:
    """Score the pieces of a tokenizer file by their use in the distinct training words."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=False)
    pieces = sorted({piece_bytes(piece) for piece in vocabulary} | {bytes([b]) for b in range(256)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Tokenizer.from_file(tokenizer).encode_batch_fast
        place = {piece: i for i, piece in enumerate(pieces)}
        raw = {number: piece_bytes(piece) for piece, number in vocabulary.items()}
        uses = np.zeros((2, len(pieces)), np.int64)
        for batch in batches:
            words = batch.column(0).to_pylist()
            for word, encoded in zip(words, encode(words, add_special_tokens=False), strict=True):
                parts, written = [raw.get(i, b"") for i in encoded.ids], word.encode()
                if b"".join(parts) != written:
                    parts = [written[i : i + 1] for i in range(len(written))]
                *inner, last = (place[part] for part in parts)
                uses[1, last] += 1
                for part in inner:
                    uses[0, part] += 1
        yield _uses_batch(uses)

    trained = words.where("trained > 0").select("word")
    scores = _piece_uses(trained, count, len(pieces)) + SMOOTHING
    lattice = Lattice(pieces, *(scores / scores.sum()))
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            uses = np.zeros((2, len(pieces)))
            for table in _gathered(batches):
                uses += shared.value.expected_uses(table["word"].combine_chunks())
            yield _uses_batch(uses)

        scores = _piece_uses(trained, expect, len(pieces)) + FLOOR
        lattice = Lattice(pieces, *(scores / scores.sum()))
    return lattice


def _uses_batch(uses: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.arange(uses.shape[1])), *(pa.array(u.astype(np.float64)) for u in uses)]
    return pa.RecordBatch.from_arrays(columns, ["piece", "inside", "final"])


def _piece_uses(words: DataFrame, count: Callable, pieces: int) -> np.ndarray:
    """Sum what count finds in each task; one row per piece of the vocabulary reaches the driver."""
    found = words.mapInArrow(count, "piece bigint, inside double, final double").groupBy("piece")
    table = found.agg(F.sum("inside").alias("inside"), F.sum("final").alias("final")).toArrow()
    uses = np.zeros((2, pieces))
    for i, name in enumerate(("inside", "final")):
        uses[i, table["piece"].to_numpy()] = table[name].to_numpy()
    return uses


def _word_scores(words: DataFrame, lattice: Lattice, known: Callable[[Column], Column], left: float) -> DataFrame:
    """For each word its hash, count in training and log10 probability."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            word = table["word"].combine_chunks()
            spelled = pa.array(shared.value.log_probabilities(word))
            yield from table.append_column("spelled", spelled).to_batches()

    spelled = words.mapInArrow(score, "word string, trained bigint, total bigint, spelled double")
    rest = F.lit(math.log(left)) + F.col("spelled")
    frequent = F.when(F.col("trained") > 0, known(F.col("trained")))
    both = F.log(F.exp(rest) + frequent)
    return spelled.select(
        F.xxhash64("word").alias("word"), "trained", "total", (F.coalesce(both, rest) / math.log(10)).alias("score")
    )


def score_documents(
    docs: DataFrame, held_out: Column, tokenizer: str, frequent: int = FREQUENT, memory: float = MEMORY
) -> DataFrame:
    """Score all documents with a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 by smoothed word frequencies) and score (log10 by the model).
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = stored(word_counts(texts), "words")
    ends = texts.where("not held_out").count()
    once, twice, distinct, tokens = words.agg(
        F.count_if(F.col("trained") == 1), F.count_if(F.col("trained") == 2),
        F.count_if(F.col("trained") > 0), F.coalesce(F.sum("trained"), F.lit(0)),
    ).first()
    tokens, distinct_tokens = tokens + ends, distinct + (ends > 0)
    discount = once / (once + 2 * twice) if once else 0.5
    left = discount * distinct / tokens if distinct else 1.0
    weight = lambda count: (count - discount) / tokens
    scored = stored(_word_scores(words, fitted_lattice(words, tokenizer), weight, left), "word-scores")
    base = lambda count: math.log10((count + 1) / (tokens + distinct_tokens + 1))
    end_score = math.log10(memory * ends / tokens if ends else 1.0)

    sizes = scored.groupBy("total").count().orderBy(F.desc("total"))
    least = _smallest_count(sizes, frequent)
    table = scored.where(F.col("total") >= least).select("word", "trained", "score").toArrow()
    order = np.argsort(table["word"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast([table[c].to_numpy()[order] for c in table.column_names])

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base:double,score:double,"
                 "rare:array<struct<word:bigint,before:bigint>>>")
    def summed(texts: pa.Array) -> pa.Array:
        keys, counts, scores = shared.value
        scale, runs = tokens + distinct_tokens + 1, [*blocks(texts)] or [pa.array([], pa.string())]
        return pa.concat_arrays([_sum_frequent(run, keys, counts, scores, scale, memory) for run in runs])

    rows = stored(
        texts.select("doc_id", "held_out", summed("text").alias("sums"), F.monotonically_increasing_id().alias("row")),
        "document-sums",
    )
    rare = rows.select("row", F.inline("sums.rare")).join(scored, "word")
    fresh = F.col("score") + math.log10(memory)
    returning = F.log10(F.pow(F.lit(10.0), fresh) + F.col("before"))
    rare_base = F.log10((F.col("trained") + 1) / F.lit(float(tokens + distinct_tokens + 1)))
    rest = rare.groupBy("row").agg(
        F.count_if(F.col("trained") > 0).alias("known"),
        F.sum(rare_base).alias("base"),
        F.sum(F.when(F.col("before") > 0, returning).otherwise(fresh)).alias("score"),
    )
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return rows.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        F.col("sums.n_tokens").alias("n_tokens"),
        (F.col("sums.n_known") + more("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("sums.base") + more("base") + base(ends)).alias("base_score"),
        (F.col("sums.score") + more("score") + end_score).alias("score"),
    )


def _smallest_count(sizes: DataFrame, most: int) -> int:
    """The smallest count such that at most `most` words are as frequent; sizes: (total, count)."""
    words = 0
    for row in sizes.toLocalIterator():
        words += row["count"]
        if words > most:
            return row["total"] + 1
    return 0


def _occurrences(owners: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How often each word has occurred in its text before."""
    keys = owners * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], np.arange(len(keys))
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    before = np.zeros(len(keys), np.int64)
    before[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return before


def _sum_frequent(
    texts: pa.Array, keys: np.ndarray, counts: np.ndarray, scores: np.ndarray, scale: int, memory: float
) -> pa.Array:
    """Sums over the words of each text that are in the table, and a list of the others."""
    words = split_words(texts, lower=True)
    codes, distinct = words.coded()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w[:-1], 42) for w in distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
    hashes = hashes.view(np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
    found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
    owners, n = words.owners(), len(texts)
    before, there = _occurrences(owners, codes), found[codes]
    place, owner = at[codes[there]], owners[there]
    base = np.log10((counts[place] + 1) / scale)
    fresh = scores[place] + np.log10(memory)
    seen = before[there]
    drawn = np.where(seen > 0, np.log10(10.0**fresh + np.maximum(seen, 1e-300)), fresh)
    lengths = np.diff(words.bounds)
    ways = np.r_[0, np.cumsum(np.log10(memory + np.arange(lengths.max(initial=0) + 1)))][lengths + 1]
    rare = pa.StructArray.from_arrays([pa.array(hashes[codes[~there]]), pa.array(before[~there])], ["word", "before"])
    cuts = np.r_[0, np.cumsum(np.bincount(owners[~there], minlength=n))]
    columns = {
        "n_tokens": lengths + 1,
        "n_known": np.bincount(owner[counts[place] > 0], minlength=n),
        "base": np.bincount(owner, base, n),
        "score": np.bincount(owner, drawn, n) - ways,
    }
    arrays = [pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays([*arrays, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)], [*columns, "rare"])
