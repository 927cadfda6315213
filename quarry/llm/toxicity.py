"""Toxicity scores from the nearest labelled documents.

Documents are compared by the exact cosine of their TF-IDF vectors over all words and word
beginnings of the labelled documents.  A term weighs the more, the more significantly toxic
documents use it more often than others.
The labelled documents' vectors lie in an inverted index cut into blocks.  The largest weight
of a term in a block bounds every similarity there, so blocks are visited from the highest
bound down, until no later one can hold a closer neighbour.  Terms that many documents use
bound little; their weights fill a matrix instead.  The neighbours vote with their similarity; the share of toxic votes is turned into a probability by how labelled documents
fared when they were scored without themselves.

The index holds a bounded sample of the labelled documents, those with the smallest hash of
doc_id; exact copies count as one, toxic if any is labelled so.  Document frequencies cover all
documents.  Labels without doc_id or class are left out.

Null texts count as empty.  Documents without any term of the index get the share of toxic
documents among the labelled ones.  Of equally close neighbours any may count.  A very long text is scored whole, by one task.  Only doc_id and text are read, so
other columns may have any name.
Repeated rows are scored alike, without labels every score is zero, and an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.texts import blocks, split_words

LABELLED = 2_500
TELLING = 0.1
NEIGHBOURS = 15
BLOCK = 256
COMMON = 0.05
TOGETHER = 128
PREFIXES = (5,)
THRESHOLD = 0.3
REMEMBERED = 20_000

#: Letters, which include all bytes of non-ASCII characters, make up words; everything else parts them.
APART = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _term_columns(words: pa.Array) -> list[pa.Array]:
    """The terms of each distinct word: itself, and its beginnings, marked by a star, or null."""
    words = pc.utf8_slice_codeunits(words, 0, -1)
    lengths = pc.utf8_length(words)
    starts = [
        pc.if_else(pc.greater_equal(lengths, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", ""), None)
        for n in PREFIXES
    ]
    return [words, *starts]


def term_counts(texts: pa.Array, terms: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """How often each text has each term: text numbers, term numbers, counts, and the terms.

    Only the given terms are counted, or all of them if none are given.
    """
    words = split_words(texts, lower=True, separators=APART)
    codes, distinct = words.coded()
    columns, owners = _term_columns(distinct), words.owners()
    if terms is None:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        terms, numbers = encoded.dictionary, encoded.indices.fill_null(-1).to_numpy()
    else:
        numbers = pc.index_in(pa.concat_arrays(columns), terms).fill_null(-1).to_numpy()
    pairs = []
    for of_word in numbers.reshape(len(columns), -1):
        number = of_word[codes]
        there = number >= 0
        pairs.append(owners[there] * len(terms) + number[there])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return pairs // max(1, len(terms)), pairs % max(1, len(terms)), counts, terms


def _association(toxic: np.ndarray, other: np.ndarray, all_toxic: int, all_other: int) -> np.ndarray:
    """Log-likelihood ratio of each term's use in toxic and other documents, zero if not toxic."""
    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    share, uses = all_toxic / (all_toxic + all_other), toxic + other
    rest = all_toxic + all_other - uses
    ratio = 2 * (part(toxic, uses * share) + part(other, uses * (1 - share))
                 + part(all_toxic - toxic, rest * share) + part(all_other - other, rest * (1 - share)))
    return np.where(toxic > uses * share, ratio, 0)


def sample_terms(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All terms of a sample (text, toxic) in order, and how telling of toxic documents each one is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in blocks(batch.column(0)):
                toxic = batch.column(1).slice(start, len(block)).to_numpy(zero_copy_only=False) == 1
                start += len(block)
                owners, numbers, _, terms = term_counts(block)
                of_toxic = np.bincount(numbers[toxic[owners]], minlength=len(terms))
                uses = np.bincount(numbers, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([terms, pa.array(of_toxic), pa.array(uses - of_toxic)], ["term", "toxic", "other"])

    totals = {row["toxic"]: row["count"] for row in sample.groupBy(F.expr("toxic = 1").alias("toxic")).count().collect()}
    used = sample.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, other bigint").groupBy("term")
    counted = used.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("term is not null").toArrow()
    counted = counted.sort_by("term").combine_chunks()
    terms, toxic, other = (pa.concat_arrays(counted[c].chunks) if len(counted) else pa.array([], t)
                           for c, t in (("term", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())))
    if len(totals) < 2:
        return terms, np.zeros(len(terms))
    return terms, _association(toxic.to_numpy(), other.to_numpy(), totals[True], totals[False])


def inverse_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Inverse document frequencies of the terms over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, texts = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for block in blocks(batch.column(0)):
                used += np.bincount(term_counts(block, terms)[1], minlength=len(terms))
        found = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, found]), pa.array(np.r_[texts, used[found]])], ["term", "documents"])

    counted = docs.select("text").mapInArrow(count, "term bigint, documents bigint")
    counted = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    found = np.zeros(len(terms) + 1)
    found[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    return np.log((found[-1] + 1) / (found[:-1] + 1)) + 1


def unit_vectors(owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each text's terms in its TF-IDF vector of length one.

    Weights are multiples of 2^-26, so that cosines are the same in whatever order they are summed.
    """
    values = (1 + np.log(counts)) * weights[terms]
    lengths = np.sqrt(np.bincount(owners, values * values))
    return np.ldexp(np.rint(np.ldexp(values / lengths[owners], 26)), -26) if len(values) else values


def by_text(owners: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut columns where the owner changes: the owner, then its part of each column."""
    cuts = np.r_[0, np.flatnonzero(np.diff(owners)) + 1, len(owners)].tolist()
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield int(owners[start]), *(c[start:stop] for c in columns)


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    lengths = stops - starts
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BlockMaxIndex:
    """Vectors by term, with the largest weight of every term in every block of documents.

    The postings lie in order of term and place.  Those of one term in one block make a run.
    Terms that more than a share COMMON of the documents have are rows of a matrix instead.
    """

    def __init__(self, owners: np.ndarray, terms: np.ndarray, values: np.ndarray, labels: np.ndarray, count: int) -> None:
        """Document owners[i], which has labels[owners[i]], has terms[i], below count, with weight values[i]."""
        strongest = np.full(len(labels), -1)
        rising = np.argsort(values, kind="stable")
        strongest[owners[rising]] = terms[rising]
        self.order = np.argsort(strongest, kind="stable")
        self.labels = labels[self.order]
        places = np.argsort(self.order)[owners]

        common = np.bincount(terms, minlength=count) > COMMON * len(labels)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), len(labels)))
        inside = common[terms]
        self.matrix[self.row[terms[inside]], places[inside]] = values[inside]

        places, terms, values = places[~inside], terms[~inside], values[~inside]
        sort = np.lexsort((places, terms))
        self.places, self.values, terms = places[sort].astype(np.int32), values[sort], terms[sort]
        self.heads = np.arange(0, len(labels), BLOCK)
        runs = terms * (len(self.heads) + 1) + self.places // BLOCK
        begins = np.flatnonzero(np.diff(runs, prepend=-1))
        self.begins = np.r_[begins, len(runs)]
        self.blocks = self.places[begins] // BLOCK
        self.largest = np.maximum.reduceat(self.values, begins) if len(begins) else self.values
        self.runs = np.searchsorted(terms[begins], np.arange(count + 1))

    def _nearest(self, terms: np.ndarray, values: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest documents, if common terms alone make them as near as `near` says."""
        first, last = self.runs[terms], self.runs[terms + 1]
        runs, values = ranges(first, last), np.repeat(values, last - first)
        blocks_of = self.blocks[runs]
        bounds = np.maximum.reduceat(near, self.heads) + np.bincount(blocks_of, values * self.largest[runs], len(self.heads))
        falling = np.argsort(-bounds, kind="stable")
        places, found, start = np.zeros(0, np.int64), np.zeros(0), 0
        while start < len(falling):
            least = found[-1] if len(found) == k else 0
            # As many blocks at once as have been visited before, if they can still hold neighbours.
            visit = falling[start : 2 * start + 1]
            visit = visit[bounds[visit] > least]
            if not len(visit):
                break
            start += len(visit)
            chosen = np.zeros(len(bounds), bool)
            chosen[visit] = True
            of_runs = np.flatnonzero(chosen[blocks_of])
            begin, end = self.begins[runs[of_runs]], self.begins[runs[of_runs] + 1]
            postings = ranges(begin, end)
            more = np.repeat(values[of_runs], end - begin) * self.values[postings]
            sums = near + np.bincount(self.places[postings], more, len(near))
            here = np.flatnonzero((sums > least) & np.repeat(chosen, BLOCK)[: len(near)])
            places, found = np.r_[places, here], np.r_[found, sums[here]]
            best = np.lexsort((places, -found))[:k]
            places, found = places[best], found[best]
        return places, found

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the k documents nearest to each vector (terms, weights)."""
        for start in range(0, len(vectors), TOGETHER):
            some = vectors[start : start + TOGETHER]
            common = np.zeros((len(some), len(self.matrix)))
            for weights, (terms, values) in zip(common, some, strict=True):
                rows = self.row[terms]
                weights[rows[rows >= 0]] = values[rows >= 0]
            for (terms, values), near in zip(some, common @ self.matrix, strict=True):
                yield self._nearest(terms, values, near, k)

    def vote(self, places: np.ndarray, near: np.ndarray) -> float:
        """The share of toxic votes among neighbours, each worth its cosine."""
        return float(near @ self.labels[places] / near.sum()) if len(near) else 0.5


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes and the non-decreasing probabilities that fit the labels best (isotonic regression)."""
    levels: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
        levels.append([vote, vote, label, 1])
        while len(levels) > 1 and (levels[-2][1] == levels[-1][0] or levels[-2][2] * levels[-1][3] >= levels[-1][2] * levels[-2][3]):
            _, high, total, count = levels.pop()
            levels[-1][1:] = [high, levels[-1][2] + total, levels[-1][3] + count]
    points = [(x, (total + 0.5) / (count + 1)) for low, high, total, count in levels for x in (low, high)]
    return np.array([x for x, _ in points]), np.maximum.accumulate([p for _, p in points])


class Scorer:
    """Everything a task needs to score texts."""

    def __init__(self, sample: pa.Table, terms: pa.Array, weights: np.ndarray) -> None:
        """sample has doc_id, toxic, and the numbers and weights of each document's terms."""
        column = lambda name: pa.concat_arrays(sample[name].chunks) if len(sample) else pa.array([], sample.schema.field(name).type)
        numbers, values, labels = column("terms"), column("weights"), column("toxic").to_numpy().astype(np.int64)
        owners, numbers, values = pc.list_parent_indices(numbers).to_numpy(), numbers.flatten().to_numpy(), values.flatten().to_numpy()
        self.terms, self.weights = terms, weights
        self.none = float(labels.mean()) if len(labels) else 0.0
        self.index = BlockMaxIndex(owners, numbers.astype(np.int64), values, labels, len(terms))
        self.ids = column("doc_id").to_numpy()[self.index.order]
        place_of, known = np.argsort(self.index.order), list(by_text(owners, numbers, values))
        votes = []
        for (i, *_), (places, near) in zip(known, self.index.nearest([v for _, *v in known], NEIGHBOURS + 1), strict=True):
            others = np.flatnonzero(places != place_of[i])[:NEIGHBOURS]
            votes.append((self.index.vote(places[others], near[others]), labels[i]))
        self.votes, self.chances = calibration(*np.array(votes).T) if votes else (np.zeros(1), np.zeros(1))
        self.seen: dict[bytes, tuple[float, list[int]]] = {}

    def texts(self, texts: pa.Array) -> tuple[list[float], list[list[int]]]:
        """Scores and the doc_ids of the neighbours they rest on."""
        scores, evidence = [self.none] * len(texts), [[] for _ in range(len(texts))]
        owners, numbers, counts, _ = term_counts(texts, self.terms)
        keys, fresh = {}, {}
        for text, *vector in by_text(owners, numbers, unit_vectors(owners, numbers, counts, self.weights)):
            keys[text] = hashlib.blake2b(b"".join(x.tobytes() for x in vector), digest_size=16).digest()
            if keys[text] not in self.seen:
                fresh[keys[text]] = vector
        for key, (places, near) in zip(fresh, self.index.nearest(list(fresh.values()), NEIGHBOURS), strict=True):
            score = float(np.interp(self.index.vote(places, near), self.votes, self.chances))
            self.seen[key] = score, self.ids[places].tolist()
        for text, key in keys.items():
            scores[text], evidence[text] = self.seen[key]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        return scores, evidence


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most `most` labelled documents: doc_id, text, toxic."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return found.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))


def fitted_scorer(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Scorer:
    """Fit a scorer on labels (doc_id, toxic) of documents."""
    sample = stored(labelled_sample(docs, labels, most), "labelled")
    terms, telling = sample_terms(sample)
    weights = inverse_frequencies(docs, terms) * (1 + TELLING * telling) if len(terms) else telling

    @F.arrow_udf("struct<terms:array<int>,weights:array<double>>")
    def vectors(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            owners, numbers, counts, _ = term_counts(block, terms)
            bounds = pa.array(np.searchsorted(owners, np.arange(len(block) + 1)).astype(np.int32))
            columns = pa.array(numbers.astype(np.int32)), pa.array(unit_vectors(owners, numbers, counts, weights), pa.float64())
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, c) for c in columns], ["terms", "weights"]))
        return pa.concat_arrays(parts)

    rated = sample.select("doc_id", "toxic", vectors("text").alias("v")).select("doc_id", "toxic", "v.terms", "v.weights")
    return Scorer(rated.toArrow().sort_by("doc_id"), terms, weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = LABELLED) -> DataFrame:
    """Score all documents with the labels of those that are not held out.

    held_out is a condition on doc_id.  Returns doc_id, held_out, score (0 to 1), predicted (1
    from THRESHOLD on) and evidence, the doc_ids of the nearest labelled documents.
    """
    out = F.coalesce(held_out, F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(fitted_scorer(docs, labels.where(~out), most))

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def scored(texts: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for block in blocks(texts):
            some, near = shared.value.texts(block)
            scores += some
            evidence += near
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return docs.select("doc_id", out.alias("held_out"), scored("text").alias("s")).select(
        "doc_id",
        "held_out",
        F.col("s.score").alias("score"),
        (F.col("s.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("s.evidence").alias("evidence"),
    )
