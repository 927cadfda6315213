from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry.functions.dates import stamp_now
from quarry.functions.numeric import fahrenheit_to_celsius, safe_ratio
from quarry.plans import retail_audit as A
from quarry.session import case_sensitive, run_folder
from quarry.sources.tables import declared_table, key_range, load_table


@pytest.mark.parametrize("job,sql", [(A.invoice_number_gaps, A.INVOICE_NUMBER_GAPS_SQL), (A.service_code_summary, A.SERVICE_CODE_SUMMARY_SQL),
                                     (A.missing_daily_files, A.MISSING_DAILY_FILES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_temperatures(spark):
    # Made-up Fahrenheit readings from -40 to 119.
    df = key_range(spark, -40, 120, "temperature_f")
    out = df.select("temperature_f", fahrenheit_to_celsius("temperature_f").alias("c"))
    assert out.count() == 160
    assert out.where(F.col("temperature_f").between(90, 110)).count() == 21
    assert out.where("temperature_f = -40").first().c == -40.0


def test_declared_table_and_ratio(spark):
    df = declared_table(spark, [("a", 1, 2.0), ("b", 0, None)], "k string, n int, x double")
    got = [r[0] for r in df.select(safe_ratio(F.col("x"), F.col("n"))).collect()]
    assert got == [2.0, None]


def test_load_table_registers_view(spark, tables):
    table = load_table(spark, f"{tables}/route_counts.parquet", "parquet", view="routes_view", cache=True)
    assert spark.sql("SELECT COUNT(*) FROM routes_view").first()[0] > 0
    assert table.storageLevel.useMemory and spark.catalog.isCached("routes_view")
    table.unpersist()


def test_case_sensitive_session_does_not_leak(spark):
    other = case_sensitive(spark)
    df = other.createDataFrame([(1, 2)], "`a` int, `A` int")
    assert df.select("A").first()[0] == 2
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_stamp_now_as_of(spark):
    d, ts = stamp_now("2025-01-15")
    row = spark.range(1).select(d.alias("d"), ts.alias("t")).first()
    assert row.d == dt.date(2025, 1, 15) and row.t == dt.datetime(2025, 1, 15)


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")
