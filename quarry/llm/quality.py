"""Quality scores learned from good documents alone.

Few documents are known to be good, and nobody labels what is bad.  So the classifier learns from
trusted good documents (positives) and from documents without a label, which hold an unknown mix of
both.  Its training minimises the non-negative unbiased risk: the loss of calling unlabelled
documents good, less the part of it that the good ones among them cause, as measured on the
positives.  That difference estimates the loss on bad documents; it can't be negative, so where it
falls below zero the training steps back instead of fitting noise.  The share of good documents
in the unlabelled text, which this needs, is estimated too.

Documents are described by how often kinds of characters follow each other, by repeated words and
by length, in any language.  The classifier is fitted on a bounded sample, the documents with the
smallest hashes of doc_id; all documents are scored, each by its whole text.

Null texts count as empty, and empty texts are scored like others.  Equal texts get equal scores.
A document with several labels is trusted if all say so.  Without positives or without unlabelled
documents every score is 0.5.  Only the named columns are read, so no other one can clash.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import blocks, split_words, text_bytes

#: At most so many positives, and so many unlabelled documents, are learned from.
SAMPLE = 20_000
THRESHOLD = 0.5
STEPS = 300
RATE = 0.05
SHRINK = 1e-3

# Kinds of characters; all that are not named here (symbols and control characters) are one more.
KINDS = [
    "\n", " ", "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:", "!?", "'\"()-",
    bytes(range(128, 256)).decode("latin-1"),
]
KIND_OF = np.full(256, len(KINDS))
for _kind, _characters in enumerate(KINDS):
    KIND_OF[list(_characters.encode("latin-1"))] = _kind
FEATURES = (len(KINDS) + 1) ** 2 + 2


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES numbers for each text, without nulls."""
    data, at = text_bytes(texts)
    kinds, owner = KIND_OF[data], np.repeat(np.arange(len(texts)), np.diff(at))
    pairs, inside = kinds[:-1] * (len(KINDS) + 1) + kinds[1:], owner[:-1] == owner[1:]
    counts = np.bincount((owner[:-1] * (FEATURES - 2) + pairs)[inside], minlength=len(texts) * (FEATURES - 2))
    counts = counts.reshape(len(texts), -1)
    words = split_words(texts)
    codes, of = words.coded()[0], words.owners()
    repeated = np.bincount(of[1:][(codes[1:] == codes[:-1]) & (of[1:] == of[:-1])], minlength=len(texts))
    shares = [counts / np.maximum(1, counts.sum(1, keepdims=True)), (repeated / np.maximum(1, np.diff(words.bounds)))[:, None]]
    return np.hstack([*map(np.sqrt, shares), np.log1p(np.diff(at))[:, None] / 10])


def feature_lists(texts: pa.Array) -> pa.Array:
    rows = [text_features(block) for block in blocks(texts)]
    flat = np.concatenate([np.zeros((0, FEATURES)), *rows]).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * FEATURES), pa.array(flat))


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


@dataclass
class Model:
    """A linear classifier of standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _chance((rows - self.mean) / self.spread @ self.weights + self.bias)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk, given the share of good documents among the unlabelled."""
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (np.c_[(x - mean) / spread, np.ones(len(x))] for x in (good, unlabelled))
    weights, drift, size = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, STEPS + 1):
        of_good, of_any = good @ weights, unlabelled @ weights
        # The logistic loss of calling a document good is log(1 + exp(margin)) if it is bad.
        bad_risk = np.logaddexp(0, of_any).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = unlabelled.T @ _chance(of_any) / len(of_any) - prior * good.T @ _chance(of_good) / len(of_good)
        if bad_risk >= 0:
            slope = slope - prior * good.T @ _chance(-of_good) / len(of_good)
        else:
            slope = -slope
        slope[:-1] += SHRINK * weights[:-1]
        # Adam: steps of a size that hardly depends on the slope's.
        drift, size = 0.9 * drift + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        weights = weights - RATE * drift / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return Model(mean, spread, weights[:-1], float(weights[-1]))


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled.

    Half of the documents rank the other half.  Above any score lie at least as many unlabelled
    documents as good ones among them, so the share of all unlabelled documents there, divided by
    that of the positives, is an upper limit; the lowest one counts, allowing for chance.
    """
    ranking = fit(good[::2], unlabelled[::2], 0.5)
    of_good, of_any = ranking.score(good[1::2]), ranking.score(unlabelled[1::2])
    if not len(of_good) or not len(of_any):
        return 0.5
    chance = sum(math.sqrt(math.log(20) / 2 / len(x)) for x in (of_good, of_any))
    limits = []
    for least in np.quantile(of_good, np.linspace(0, 0.99, 100)):
        goods, all_there = (of_good >= least).mean(), (of_any >= least).mean()
        limits.append(((all_there + chance) / goods, all_there / goods))
    return float(np.clip(min(limits)[1], 0.01, 0.99))


def sampled_features(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of the documents whose doc_id is among the `most` of ids with the smallest hashes."""
    features = F.arrow_udf(feature_lists, "array<double>")
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("doc_id", features("text").alias("features")).orderBy("doc_id").toArrow()["features"]
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)


def fitted_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model | None:
    """Fit on documents that labels (doc_id, quality) call good and on those without a label."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = sampled_features(docs, known.where("quality = 1").select("doc_id"), most)
    unlabelled = sampled_features(docs, docs.select("doc_id").join(known, "doc_id", "left_anti"), most)
    if not len(good) or not len(unlabelled):
        return None
    return fit(good, unlabelled, estimated_prior(good, unlabelled))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = SAMPLE) -> DataFrame:
    """Score all documents, learning from those that are not held out.

    held_out is a condition on doc_id.  Returns doc_id, held_out, score (0 to 1, higher for better
    documents) and predicted (1 from THRESHOLD on).
    """
    out = F.coalesce(held_out, F.lit(False))
    model = fitted_model(docs.where(~out), labels.where(~out), most)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(np.concatenate([np.zeros(0), *(model.score(text_features(block)) for block in blocks(texts))]))

    rated = docs.select("doc_id", out.alias("held_out"), scored("text").alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
