from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry.operators.ranks import descending_ranks, expand_counts
from quarry.plans import retail_sales as S

ORACLES = [
    (S.invoice_sales_summary, S.INVOICE_SALES_SUMMARY_SQL),
    (S.country_sales_summary, S.COUNTRY_SALES_SUMMARY_SQL),
    (S.daily_customer_spend, S.DAILY_CUSTOMER_SPEND_SQL),
    (S.invoice_customer_line_counts, S.INVOICE_CUSTOMER_LINE_COUNTS_SQL),
    (S.customer_day_quantity_ranks, S.CUSTOMER_DAY_QUANTITY_RANKS_SQL),
    (S.stock_day_price_ranks, S.STOCK_DAY_PRICE_RANKS_SQL),
    (S.customer_quantity_by_last_name, S.CUSTOMER_QUANTITY_BY_LAST_NAME_SQL),
    (S.last_name_invoice_cube, S.LAST_NAME_INVOICE_CUBE_SQL),
    (S.top_priced_purchases_in_country, S.TOP_PRICED_PURCHASES_IN_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_ranks_match_window_functions_with_nulls_and_ties(spark):
    from pyspark.sql import Window

    # Made-up groups with ties, nulls and one large group.
    rows = [("a", v) for v in [5, 5, 3, None, None, 1, 5]] + [("b", None)] + [("c", i % 4) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = descending_ranks(df, ["g"], "v", group_max="mx", group_min="mn", group_count="cnt", chunk_rows=3)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select(
        "g", "v", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
        F.max("v").over(Window.partitionBy("g")).alias("mx"), F.min("v").over(Window.partitionBy("g")).alias("mn"),
        F.count("v").over(Window.partitionBy("g")).alias("cnt"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("x", 10), ("y", 2), ("z", 1), ("e", 0), ("n", None)], "k string, n long")
    out = expand_counts(df, "n", chunk_rows=3).groupBy("k").count().collect()
    assert dict((r.k, r["count"]) for r in out) == {"x": 10, "y": 2, "z": 1}


def test_cube_total_equals_plain_total(spark, tables):
    cube = S.last_name_invoice_cube(spark, tables)
    total = cube.where("level = 3").first()
    plain = (
        S.lines(spark, tables).join(S.shoppers(spark, tables), F.col("customer_id") == F.col("id"))
        .agg(F.sum("quantity").alias("s"), F.min("quantity").alias("mn"), F.max("quantity").alias("mx")).first()
    )
    assert (total.sum_quantity, total.min_quantity, total.max_quantity) == (plain.s, plain.mn, plain.mx)


def test_pivot_cells_equal_grouped_sums(spark, tables, tmp_path):
    S.stock_last_name_pivot(spark, tables).write.parquet(str(tmp_path / "pivot"))
    row = spark.read.parquet(str(tmp_path / "pivot")).orderBy("stock_code").first()
    want = (
        S.lines(spark, tables).join(S.shoppers(spark, tables), F.col("customer_id") == F.col("id"))
        .where(F.col("stock_code") == row.stock_code).groupBy("last_name").agg(F.sum("quantity").alias("q")).collect()
    )
    assert row.quantity_by_last_name == {r.last_name: r.q for r in want}


def test_line_counts_add_up_per_invoice(spark, tables):
    df = S.invoice_customer_line_counts(spark, tables)
    bad = df.groupBy("invoice_no").agg(F.sum("line_count").alias("s"), F.first("invoice_line_count").alias("t"))
    assert bad.where("s != t").count() == 0


def test_ranks_do_not_depend_on_partition_count(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, S.customer_day_quantity_ranks(spark, tables).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, S.customer_day_quantity_ranks(spark, tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
