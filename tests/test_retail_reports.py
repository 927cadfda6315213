"""Reports over invoice lines, and the rules they rest on; the lines written here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.plans import retail_reports as R
from quarry.plans.books import BOOK_WORD
from quarry.plans.retail_sales import lines
from quarry.sources.export_text import parse_export_lines


@pytest.mark.parametrize("job,sql", [
    (R.country_day_sales_rollup, R.COUNTRY_DAY_SALES_ROLLUP_SQL), (R.stock_rolling_price, R.STOCK_ROLLING_PRICE_SQL),
    (R.companion_products, R.COMPANION_PRODUCTS_SQL), (R.stock_code_price_changes, R.STOCK_CODE_PRICE_CHANGES_SQL),
])
def test_reports_equal_reference_sql(spark, tables, job, sql):
    assert_matches(job(spark, tables), tables, sql)


def test_export_lines_give_the_first_broken_rule(spark):
    tail = "1/2/2024 3:04,1.5"
    cases = {
        f"1,a,x,2,{tail},9007199254740993,B": None,
        f'1,a"b,c"d,2,{tail},,B': None,
        f'1,a,"x, ""y""",2,{tail},7.0,B': None,
        f'1,a,"x,2,{tail},7,B': "field_count",
        f"1,a,x,6pcs,{tail},7,B": "quantity",
        "1,a,x,6,1/2/2024 3:04,1e5,7,B": "price",
        "1,a,x,6,2/30/2024 3:04,1,7,B": "date",
        f"1,a,x,2,{tail},12345678901234567890,B": "customer_id",
        f"1,a,x,2,{tail},7.5,B": "customer_id",
        f"1,a,x,2,{tail},17E1,B": "customer_id",
        f"1,a,x,2,{tail},7.00000000001,B": "customer_id",
        f"1,,x,2,{tail},7,B": "missing_text",
    }
    data = spark.createDataFrame([(line,) for line in cases], "line string")
    found = {r.line: r for r in parse_export_lines(data).collect()}
    assert {line: r.reason for line, r in found.items()} == cases
    assert found[next(iter(cases))].customer_id == 9007199254740993


def test_file_quality_counts_add_up(spark, tables, tmp_path):
    counts = R.check_daily_files(lines(spark, tables), str(tmp_path / "kept"), "2025-01-15")
    total = {r.measure: r.n for r in counts.groupBy("measure").agg(F.sum("line_count").alias("n")).collect()}
    assert total["read"] == lines(spark, tables).count() and total["dropped"] > 0
    assert total["read"] - total["dropped"] == spark.read.parquet(str(tmp_path / "kept")).count()
    assert {r.report_date for r in counts.collect()} == {dt.date(2025, 1, 15)}


def test_clock_times_survive_a_zone_that_skips_them(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        text = spark.createDataFrame([("3/31/2024 2:30",), ("x",)], "t string")
        found = [r[0] for r in text.select(dates.parse_timestamp(F.col("t"), dates.US_DATETIME)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [dt.datetime(2024, 3, 31, 2, 30), None]


def test_words_keep_inner_apostrophes_and_marks(spark):
    text = spark.createDataFrame([("she’d 'quoted' ét́e-x2y o''k",)], "t string")
    words = text.select(F.regexp_extract_all("t", F.lit(BOOK_WORD), F.lit(0))).first()[0]
    assert words == ["she’d", "quoted", "ét́e", "x", "y", "o", "k"]
