from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry import session
from quarry.plans import retail_profile as P
from quarry.plans.retail_sales import lines

ORACLES = [
    (P.quantity_price_moments, P.QUANTITY_PRICE_MOMENTS_SQL),
    (P.quantity_price_correlation, P.QUANTITY_PRICE_CORRELATION_SQL),
    (P.price_deviation_from_mean, P.PRICE_DEVIATION_FROM_MEAN_SQL),
    (P.column_cardinality, P.COLUMN_CARDINALITY_SQL),
    (P.invoice_code_sets, P.INVOICE_CODE_SETS_SQL),
    (P.retail_line_dedup, P.RETAIL_LINE_DEDUP_SQL),
    (P.ordered_line_slices, P.ORDERED_LINE_SLICES_SQL),
    (P.color_label_crosstab, P.COLOR_LABEL_CROSSTAB_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_price_quartiles_are_monotone(spark, tables):
    df = P.price_quartile_tiles(spark, tables)
    bounds = df.groupBy("quartile").agg(F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi")).orderBy("quartile").collect()
    assert [b.quartile for b in bounds] == [1, 2, 3, 4]
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi <= b.lo


def test_quantile_cuts_within_rank_error(spark, tables):
    cuts = P.unit_price_quantiles(spark, tables).collect()
    values = sorted(r.unit_price for r in lines(spark, tables).select("unit_price").collect() if r.unit_price is not None)
    n = len(values)
    assert [c.probability for c in cuts] == P.QUANTILE_PROBABILITIES and len(cuts) == 21
    for c in cuts:
        target = math.ceil(c.probability * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == c.cut]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.05 * n


def test_describe_matches_aggregates(spark, tables):
    d = {r.summary: r for r in P.describe_columns(spark, tables).collect()}
    agg = lines(spark, tables).agg(F.count("quantity"), F.avg("unit_price"), F.max("customer_id")).first()
    assert int(d["count"].quantity) == agg[0]
    assert math.isclose(float(d["mean"].unit_price), agg[1], rel_tol=1e-9)
    assert int(d["max"].customer_id) == agg[2]


def test_approx_distinct_within_three_sigma(spark, tables):
    r = P.distinct_stock_codes_approx(spark, tables).first()
    for rsd, name in zip(P.DISTINCT_RSDS, ["approx_rsd_10", "approx_rsd_05", "approx_rsd_01"]):
        assert abs(r[name] - r.exact_distinct) <= 3 * rsd * r.exact_distinct


def test_sample_size_and_repeatability(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    n = lines(spark, tables).count()
    a = P.line_sample(spark, tables)
    k = a.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 5
    assert a.exceptAll(lines(spark, tables)).count() == 0
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, P.line_sample(spark, tables).collect()), key=repr)


def test_split_shares(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    n = lines(spark, tables).count()
    rows = sorted(P.line_random_split(spark, tables).collect())
    assert [r.split_index for r in rows] == [0, 1]
    assert sum(r.row_count for r in rows) == n
    for r, w in zip(rows, [0.25, 0.75]):
        assert abs(r.share - w) <= 5 * math.sqrt(0.1875 / n) + 1 / n
    assert rows == sorted(P.line_random_split(spark, tables).collect())


def test_unique_ids(spark, tables):
    df = P.unique_line_ids(spark, tables)
    assert df.select("line_id").distinct().count() == df.count() == lines(spark, tables).count()


def test_customer_lines_share_a_partition(spark, tables):
    df = P.customer_hash_partitions(spark, tables)
    spread = df.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count_distinct("partition_id").alias("p"))
    assert spread.where("p > 1").count() == 0
    assert df.count() == lines(spark, tables).count()


def test_cardinality_counts_nulls_and_empty_tables(spark):
    from quarry.operators.profiling import column_cardinality

    # Made-up rows: a repeated value, nulls, and signed zeros that group as one value.
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), (None, None), ("b", 1.5)], "s string, x double")
    got = {r.column_name: r.distinct_values for r in column_cardinality(df).collect()}
    assert got == {"s": 3, "x": 3}
    empty = column_cardinality(df.limit(0)).collect()
    assert sorted((r.column_name, r.distinct_values) for r in empty) == [("s", 0), ("x", 0)]
    approx = {r.column_name: r.distinct_values for r in column_cardinality(df, approximate=True).collect()}
    assert approx == {"s": 3, "x": 3}


def test_large_tables_get_more_partitions(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 20)
    parts = -(-lines(spark, tables).count() // 20)
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert P.customer_hash_partitions(spark, tables).rdd.getNumPartitions() == parts


def test_repeated_lines_are_compared_after_they_are_dealt_out(spark, tables):
    plan = P.retail_line_dedup(spark, tables)._jdf.queryExecution().executedPlan().toString()
    # A plan reads from its last step up: every comparison stands above the only exchange.
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
