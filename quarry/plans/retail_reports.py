"""Reports over invoice lines: subtotals, prices, products bought together, file quality and rejected export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import stamp_now
from quarry.operators.pairs import item_sets, joint_counts
from quarry.plans.retail_files import export_lines
from quarry.plans.retail_sales import line_total, lines
from quarry.session import run_folder
from quarry.sources import export_text

FILE_MEASURES = ["read", "dropped", "no_description", "no_customer", "late"]


def country_day_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by country and day (level 0), by country (1) and altogether (3).

    Lines are summed by country and day first, so only those sums are multiplied by the levels.
    """
    daily = lines(spark, tables_dir).groupBy("country", F.to_date("invoice_date").alias("day")).agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum(line_total()).alias("s")
    )
    return daily.rollup("country", "day").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("line_count"),
        F.sum("q").cast("long").alias("total_quantity"),
        F.round(F.sum("s"), 2).cast("double").alias("total_sales"),
    ).where("line_count is not null")


COUNTRY_DAY_SALES_ROLLUP_SQL = """
SELECT country, CAST(invoice_date AS DATE) AS day, CAST(GROUPING(country, CAST(invoice_date AS DATE)) AS INTEGER) AS level,
       COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(ROUND(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,6)), 4)), 2) AS DOUBLE) AS total_sales
FROM retail_lines
GROUP BY ROLLUP (country, CAST(invoice_date AS DATE))
"""


def stock_rolling_price(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Each product's mean price a day, and the mean of these over the calendar days up to it."""
    daily = lines(spark, tables_dir).groupBy("stock_code", F.to_date("invoice_date").alias("date")).agg(
        F.count("*").alias("line_count"), F.avg("unit_price").alias("day_price")
    )
    window = Window.partitionBy("stock_code").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily.select(
        "*",
        F.avg("day_price").over(window).alias("rolling_price"),
        F.count("*").over(window).cast("int").alias("days_in_window"),
    )


STOCK_ROLLING_PRICE_SQL = """
WITH d AS (SELECT stock_code, CAST(invoice_date AS DATE) AS date, COUNT(*) AS line_count, AVG(unit_price) AS day_price
           FROM retail_lines GROUP BY ALL)
SELECT *, AVG(day_price) OVER w AS rolling_price, CAST(COUNT(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY stock_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def check_daily_files(invoice_lines: DataFrame, kept_path: str, report_date: str | None = None) -> DataFrame:
    """Write the lines that name a product or a customer, and count lines per file and measure."""
    named = ["description", "customer_id"]
    invoice_lines.dropna(how="all", subset=named).write.parquet(kept_path)
    kept = F.coalesce(*(F.col(c).cast("string") for c in named)).isNotNull()
    conditions = {
        "read": F.lit(True),
        "dropped": ~kept,
        "no_description": kept & F.col("description").isNull(),
        "no_customer": kept & F.col("customer_id").isNull(),
        "late": kept & (F.to_date("invoice_date") < F.col("file_date")),
    }
    counts = invoice_lines.groupBy("file_date").agg(*(F.count_if(conditions[m]).alias(m) for m in FILE_MEASURES))
    rows = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("line_count")) for m in FILE_MEASURES))
    today, _ = stamp_now(report_date)
    return counts.select("file_date", F.inline(rows)).select(
        "*", today.alias("report_date"), F.datediff(today, "file_date").alias("age_days")
    )


def daily_file_quality(spark: SparkSession, tables_dir: str, report_date: str | None = None) -> DataFrame:
    """Line counts of every daily file as of the report date, by default today."""
    return check_daily_files(lines(spark, tables_dir), run_folder(spark, "kept-lines"), report_date)


def export_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed export lines of each file by the first rule they break."""
    parsed = export_text.parse_export_lines(export_lines(spark, tables_dir))
    return parsed.where("reason is not null").groupBy("file_name", "reason").agg(F.count("*").alias("line_count"))


def companion_products(spark: SparkSession, tables_dir: str, most: int = 5) -> DataFrame:
    """For each product, the others most often bought on the same invoice, with confidence and lift."""
    bought = lines(spark, tables_dir).where("invoice_no not like 'C%'").select("invoice_no", "stock_code")
    invoices = bought.select("invoice_no").distinct().count()
    baskets = item_sets(bought, "invoice_no", "stock_code")
    holding = baskets.select(F.explode("items").alias("stock_code")).groupBy("stock_code").agg(F.count("*").alias("held"))
    ends = [F.struct(F.col(a).alias("stock_code"), F.col(b).alias("companion_code")) for a, b in (("first", "second"), ("second", "first"))]
    both = joint_counts(bought, "invoice_no", "stock_code").select(F.inline(F.array(*ends)), "shared")
    order = Window.partitionBy("stock_code").orderBy(F.desc("shared"), "companion_code")
    best = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    of_companion = holding.select(F.col("stock_code").alias("companion_code"), F.col("held").alias("companion_held"))
    return best.join(holding, "stock_code").join(of_companion, "companion_code").select(
        "stock_code",
        "position",
        "companion_code",
        F.col("shared").alias("shared_invoices"),
        (F.col("shared") / F.col("held")).alias("confidence"),
        (F.col("shared") * F.lit(float(invoices)) / (F.col("held") * F.col("companion_held"))).alias("lift"),
    )


COMPANION_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE invoice_no NOT LIKE 'C%'),
n AS (SELECT stock_code, COUNT(*) AS held FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code, y.stock_code AS companion_code, COUNT(*) AS shared_invoices
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY ALL)
SELECT p.stock_code, CAST(ROW_NUMBER() OVER (PARTITION BY p.stock_code ORDER BY shared_invoices DESC, companion_code) AS INTEGER) AS position,
       companion_code, shared_invoices, shared_invoices / n.held AS confidence,
       shared_invoices / n.held / (m.held / (SELECT COUNT(DISTINCT invoice_no) FROM b)) AS lift
FROM p JOIN n USING (stock_code) JOIN n m ON m.stock_code = companion_code
QUALIFY position <= 5
"""


def stock_code_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a product's usual price differs from that of its previous day with sales.

    The usual price is the most frequent one of a day; of equally frequent ones, the highest.
    """
    sold = lines(spark, tables_dir).where("invoice_no not like 'C%' and unit_price > 0")
    counted = sold.groupBy("stock_code", F.to_date("invoice_date").alias("date"), "unit_price").agg(F.count("*").alias("n"))
    usual = counted.groupBy("stock_code", "date").agg(F.max(F.struct("n", "unit_price"))["unit_price"].alias("price_after"))
    before = Window.partitionBy("stock_code").orderBy("date")
    dated = usual.select(
        "stock_code", "date", F.lag("date").over(before).alias("previous_date"), F.lag("price_after").over(before).alias("price_before"), "price_after"
    )
    return dated.where("price_before != price_after")


STOCK_CODE_PRICE_CHANGES_SQL = """
WITH c AS (SELECT stock_code, CAST(invoice_date AS DATE) AS date, unit_price, COUNT(*) AS n FROM retail_lines
           WHERE invoice_no NOT LIKE 'C%' AND unit_price > 0 GROUP BY ALL),
u AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY stock_code, date ORDER BY n DESC, unit_price DESC) = 1)
SELECT stock_code, date, LAG(date) OVER w AS previous_date, LAG(unit_price) OVER w AS price_before, unit_price AS price_after
FROM u WINDOW w AS (PARTITION BY stock_code ORDER BY date) QUALIFY price_before <> price_after
"""
