"""Quality scores on made-up good and bad texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import quality


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(w + "$$$" for w in words), " | ".join(words), " ".join([words[0]] * 60), " ".join(words).upper() + "!!"])


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, int]]:
    rng = random.Random(3)
    rows = [(i, rng.random() < 0.8) for i in range(3000)]
    return [(i, made_up(rng, good), int(good)) for i, good in rows]


def test_held_out_documents_and_prior(spark, texts):
    docs = spark.createDataFrame([(i, t, "s", 0.5) for i, t, _ in texts], "doc_id bigint, text string, held_out string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i % 3], "doc_id bigint, quality int")
    # Labels of bad and of held-out documents must not matter.
    held_out = F.col("doc_id") % 3 == 1
    scored = {r.doc_id: r for r in quality.score_quality(docs, labels, held_out).collect()}
    held = [(scored[i].predicted, q) for i, _, q in texts if i % 3 == 1]
    assert all(scored[i].held_out == (i % 3 == 1) for i, *_ in texts)
    assert sum(p == q for p, q in held) > 0.97 * len(held)
    other = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert {r.doc_id: r for r in quality.score_quality(docs, other, held_out).collect()} == scored
    rows = quality.text_features(pa.array([t for _, t, _ in texts]))
    good = np.array([q == 1 for *_, q in texts])
    assert abs(quality.estimated_prior(rows[good][::2], rows) - 0.8) < 0.06


def test_risk_never_rewards_negative_loss(texts):
    rows = quality.text_features(pa.array([t for _, t, _ in texts]))
    good = np.array([q == 1 for *_, q in texts])
    # With few positives a plain unbiased risk could be lowered without end.
    model = quality.fit(rows[good][:20], rows, 0.8)
    assert np.isfinite(model.weights).all()
    assert model.score(rows[good]).mean() > 0.8 > 0.5 > model.score(rows[~good]).mean()


def test_odd_rows(spark, texts):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x" * 3_000_000), (5, "same text."), (5, "same text."), (None, "no id")]
    docs = spark.createDataFrame(rows + [(i + 10, t) for i, t, _ in texts[:200]], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i + 10, q) for i, _, q in texts[:100]] + [(1, None), (None, 1), (12, 0), (12, 1)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, labels, F.col("doc_id") % 2 == 0).collect()
    assert len(scored) == len(rows) + 200
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out is not None for r in scored)
    assert len({r.score for r in scored if r.doc_id in (1, 2)}) == len({r.score for r in scored if r.doc_id == 5}) == 1
    unlabelled = quality.score_quality(docs, labels.where("false"), F.lit(False)).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert quality.score_quality(docs.where("false"), labels, F.lit(False)).count() == 0
