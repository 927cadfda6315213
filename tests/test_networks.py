"""Pairs and networks on small made-up tables, against direct solutions."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import pairs
from quarry.operators.networks import walk_shares
from quarry.operators.pairs import joint_counts


def test_pairs_of_split_groups_are_counted_once(spark):
    rng = random.Random(2)
    groups = {g: rng.sample(range(200), n) for g, n in enumerate([1, 2, 5, 60, 150, 199])}
    want = Counter(pair for items in groups.values() for pair in itertools.combinations(sorted(items), 2))
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, i int")
    found = joint_counts(rows, "g", "i", part=16)
    assert {(r.first, r.second): r.shared for r in found.collect()} == want


def test_a_long_invoice_is_spread_over_tasks(spark):
    rows = spark.range(3000).select(F.lit("long").alias("g"), F.col("id").alias("i"))
    found = joint_counts(rows, "g", "i")
    assert found.count() == 3000 * 2999 // 2


def test_repeated_items_count_once_and_nulls_never(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", "y"), ("b", "x"), ("c", None), (None, "x"), (None, "y")]
    found = joint_counts(spark.createDataFrame(rows, "g string, i string"), "g", "i")
    assert [tuple(r) for r in found.collect()] == [("x", "y", 2)]


def test_pairs_of_many_groups_are_added_up_before_they_are_sent_on(monkeypatch):
    lists = [[str(i) for i in range(30)]] * 2000
    columns = [pa.array(lists), pa.array([[]] * len(lists), pa.list_(pa.string())), pa.array([True] * len(lists))]
    batches = pa.table(columns, ["items", "others", "within"]).to_batches(100)
    found = pa.Table.from_batches(pairs.count_batches(iter(batches)))
    assert found.num_rows == 30 * 29 // 2 and set(found["shared"].to_pylist()) == {2000}
    monkeypatch.setattr(pairs, "COUNTED", 10_000)
    monkeypatch.setattr(pairs, "LISTED", 100)
    parts = pa.Table.from_batches(pairs.count_batches(iter(batches)))
    sums = parts.group_by(["first", "second"]).aggregate([("shared", "sum")])
    assert parts.num_rows > sums.num_rows == 30 * 29 // 2 and set(sums["shared_sum"].to_pylist()) == {2000}


def direct_shares(edges: list[tuple[str, str, int]], places: list[str], follow: float = 0.85) -> dict[str, float]:
    n, at = len(places), {p: i for i, p in enumerate(places)}
    flow = np.zeros((n, n))
    for a, b, w in edges:
        flow[at[a], at[b]] += w
    out = flow.sum(1, keepdims=True)
    steps = np.where(out > 0, follow * flow / np.maximum(out, 1) + (1 - follow) / n, 1 / n)
    system = np.vstack([steps.T - np.eye(n), np.ones(n)])
    return dict(zip(places, np.linalg.lstsq(system, np.r_[np.zeros(n), 1], rcond=None)[0], strict=True))


def test_shares_equal_a_direct_solution(spark):
    edges = [("a", "b", 5), ("b", "a", 1), ("b", "c", 9), ("c", "d", 2), ("a", "d", 1), ("e", "a", 3)]
    places = ["a", "b", "c", "d", "e", "lone"]
    for factor in (1, 7):
        frame = spark.createDataFrame([(a, b, w * factor) for a, b, w in edges], "origin string, destination string, weight bigint")
        found = {r.place: r.share for r in walk_shares(frame, spark.createDataFrame([(p,) for p in places], "place string")).collect()}
        assert found == pytest.approx(direct_shares(edges, places), rel=1e-3)
        assert sum(found.values()) == pytest.approx(1)
