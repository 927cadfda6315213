"""Audit jobs over invoice lines: missing invoice numbers and files, and service-code charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import global_positions
from quarry.plans.retail_sales import line_cost, lines
from quarry.sources.tables import declared_table, key_range

DIGITS = r"^[0-9]+$"


def invoice_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of invoice numbers that were never issued, between the smallest and largest issued one.

    Cancellations (prefixed ``C``) are not issued numbers and are left out.  Each issued number is
    compared with its neighbour in sorted order, so a gap is one row, however wide it is.
    """
    issued = (
        lines(spark, tables_dir)
        .where(F.col("invoice_no").rlike(DIGITS))
        .select(F.col("invoice_no").try_cast("long").alias("number"))
        .where("number is not null")
        .distinct()
    )
    placed = global_positions(issued, ["number"])
    following = placed.select((F.col("position") - 1).alias("position"), F.col("number").alias("next"))
    return placed.join(following, "position").where("next - number > 1").select(
        (F.col("number") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("number") - 1).alias("missing"),
    )


INVOICE_NUMBER_GAPS_SQL = """
WITH n AS (SELECT DISTINCT CAST(invoice_no AS BIGINT) AS v FROM retail_lines WHERE regexp_full_match(invoice_no, '[0-9]+')),
g AS (SELECT v, LEAD(v) OVER (ORDER BY v) AS next FROM n)
SELECT v + 1 AS first_missing, next - 1 AS last_missing, next - v - 1 AS missing FROM g WHERE next - v > 1
"""

def missing_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a daily file between the first and the last one."""
    came = lines(spark, tables_dir).select("file_date").where("file_date is not null").distinct()
    first, last = came.agg(F.min(F.unix_date("file_date")), F.max(F.unix_date("file_date"))).first()
    days = key_range(spark, first or 0, last + 1 if last is not None else 0, "day")
    return days.select(F.date_from_unix_date(F.col("day").cast("int")).alias("file_date")).join(came, "file_date", "left_anti")


MISSING_DAILY_FILES_SQL = """
SELECT CAST(day AS DATE) AS file_date
FROM (SELECT unnest(generate_series(MIN(file_date), MAX(file_date), INTERVAL 1 DAY)) AS day FROM retail_lines)
WHERE CAST(day AS DATE) NOT IN (SELECT file_date FROM retail_lines WHERE file_date IS NOT NULL)
"""

# Service codes found on invoice lines and the kind of charge each records.
SERVICE_CODES = [
    ("SHIPFEE", "postage"),
    ("ADJUST", "adjustment"),
    ("BANKFEE", "bank charge"),
]


def service_code_summary(spark: SparkSession, tables_dir: str, codes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Lines, quantity, value and invoices per service code, labelled by a declared lookup.

    The lookup is a handful of literal rows; its codes also become a filter that
    reaches the Parquet scan, so only row groups holding service lines are read.
    """
    pairs = codes or SERVICE_CODES
    lookup = declared_table(spark, pairs, "stock_code string, charge string")
    df = lines(spark, tables_dir).where(F.col("stock_code").isin([c for c, _ in pairs]))
    joined = df.join(lookup, "stock_code")
    return joined.groupBy("charge", "stock_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(line_cost()).alias("total_value"),
        F.count_distinct("invoice_no").alias("invoice_count"),
    )


SERVICE_CODE_SUMMARY_SQL = """
SELECT l.charge, r.stock_code, COUNT(*) AS line_count, CAST(SUM(r.quantity) AS BIGINT) AS total_quantity,
       SUM(r.unit_price * r.quantity) AS total_value, COUNT(DISTINCT r.invoice_no) AS invoice_count
FROM retail_lines r
JOIN (VALUES ('SHIPFEE', 'postage'), ('ADJUST', 'adjustment'), ('BANKFEE', 'bank charge')) l(stock_code, charge)
  ON r.stock_code = l.stock_code
GROUP BY l.charge, r.stock_code
"""
