from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry.features import classifier, formula
from quarry.plans import modeling as M


def _levels(values):
    counts = collections.Counter(values)
    return sorted(counts, key=lambda v: (-counts[v], v))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_formula_features_match_hand_encoding(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = [r for r in M.samples(spark, tables).collect() if r.color is not None]
    colors, labs = _levels([r.color for r in raw]), _levels([r.lab for r in raw])
    want = {
        r.sample_id: ([1.0 if r.color == c else 0.0 for c in colors[:-1]] + [float(r.value1), r.value2],
                      float(labs.index(r.lab)))
        for r in raw
    }
    got = {r.sample_id: (r.features, r.label) for r in M.ml_formula_features(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_interaction_features_match_hand_encoding(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = [r for r in M.samples(spark, tables).collect() if r.color is not None]
    colors, labs = _levels([r.color for r in raw]), _levels([r.lab for r in raw])

    def enc(r):
        onehot = [1.0 if r.color == c else 0.0 for c in colors[:-1]]
        v1 = [float(r.value1) if r.color == c else 0.0 for c in colors]
        v2 = [r.value2 if r.color == c else 0.0 for c in colors]
        return onehot + [float(r.value1), r.value2] + v1 + v2

    want = {r.sample_id: (enc(r), float(labs.index(r.lab))) for r in raw}
    got = {r.sample_id: (r.features, r.label) for r in M.ml_formula_interactions(spark, tables).collect()}
    assert got == want


def test_country_label_formula(spark, tables):
    from quarry.plans.retail_sales import lines

    raw = lines(spark, tables).collect()
    levels = _levels([r.country for r in raw])
    got = M.country_label_formula(spark, tables).collect()
    assert len(got) == len(raw)
    want = sorted((r.invoice_no, r.stock_code, float(r.unit_price), float(r.quantity), float(levels.index(r.country))) for r in raw)
    assert sorted((r.invoice_no, r.stock_code, *r.features, r.label) for r in got) == want


def test_all_columns_formula_has_one_row_per_line(spark, tables):
    from quarry.plans.retail_sales import lines

    out = M.country_all_columns_formula(spark, tables)
    assert out.count() == lines(spark, tables).count()
    assert out.where(F.col("label") == 0).count() > 0


def test_every_term_has_a_slot_of_its_own(spark):
    # Made-up rows; "a" occurs in two columns, which are different terms.
    rows = [("x", "a", "a", 2.0), ("y", "b", None, 0.0), ("x", "a", "c", 1.0), ("x", None, "a", 3.0)]
    df = spark.createDataFrame(rows, "label_text string, p string, q string, n double")
    found = formula.dictionary_features(df, "label_text", ["n"], ["p", "q"], ["p", "q", "n"]).collect()
    slots = {}
    for row in found:
        entries = dict(zip(row.features.indices.tolist(), row.features.values.tolist()))
        assert entries.pop(0, 0.0) == row.n and row.features.size == 5
        assert len(entries) == (row.p is not None) + (row.q is not None)
        for slot in entries:
            slots.setdefault(slot, set()).add((row.p, row.q))
    assert len(slots) == 4
    terms = {r.slot: (r.column, r.term) for r in formula.term_dictionary(df, ["p", "q"]).collect()}
    assert terms == {0: ("p", "a"), 1: ("p", "b"), 2: ("q", "a"), 3: ("q", "c")}
    assert all(dict(zip("pq", pair))[terms[slot - 1][0]] == terms[slot - 1][1] for slot, pairs in slots.items() for pair in pairs)


def test_train_test_describe_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {(r.split, r.summary): r for r in M.ml_train_test_describe(spark, tables).collect()}
    n = M.samples(spark, tables).count()
    train, test = rows[("train", "count")].value1, rows[("test", "count")].value1
    assert train + test == n
    assert abs(train - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1
    assert sorted(rows) == sorted((s, k) for s in ("train", "test") for k in M.SUMMARIES)
    again = {(r.split, r.summary): r for r in M.ml_train_test_describe(spark, tables).collect()}
    assert again == rows


def test_classifier_quality_and_reload(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    from quarry.features import formula
    from quarry.session import run_folder

    df = formula.drop_null_rows(M.samples(spark, tables), "color")
    path = run_folder(spark, "test-model")
    scored = M.train_lab_classifier(df, path).collect()
    train_rows, held_out = classifier.held_out_split(df, [0.7, 0.3], 42)
    majority = train_rows.groupBy("lab").count().orderBy(F.desc("count")).first().lab
    share = sum(1 for r in scored if r.lab == majority) / len(scored)
    accuracy = sum(1 for r in scored if r.lab == r.prediction) / len(scored)
    assert accuracy >= share + 0.10, (accuracy, share)
    assert all(0.0 <= r.probability_good <= 1.0 for r in scored)
    assert len(scored) == held_out.count()
    again = classifier.TrainedClassifier.load(path).score(held_out, ["sample_id", "lab"], "good").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))


ORACLES = [
    (M.feature_scaling, M.FEATURE_SCALING_SQL),
    (M.feature_vector_arrays, M.FEATURE_VECTOR_ARRAYS_SQL),
    (M.sql_stage_customer_totals, M.SQL_STAGE_CUSTOMER_TOTALS_SQL),
    (M.sql_stage_line_values, M.SQL_STAGE_LINE_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_short_dictionaries_are_sent_to_the_rows(spark):
    # Made-up rows; the session's own limit for sending tables is off.
    df = spark.createDataFrame([("x", "a", 2.0), ("y", "b", 0.0)], "label_text string, p string, n double")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = formula.dictionary_features(df, "label_text", ["n"], ["p"], ["p"])
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
