"""Sales jobs over invoice lines (``retail_lines``) and the customer master (``shoppers``).

Invoice lines are skewed: one wholesale account holds about a tenth of all
lines, guest lines (null customer) about a fifth, and one country half.  The
jobs therefore aggregate before they shuffle (Spark's partial aggregation does
this for every declarative aggregate), join customer names to per-customer
totals instead of to lines, and rank on value histograms instead of sorting
whole groups in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k
from quarry.operators.ranks import descending_ranks
from quarry.session import read_table

LINE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "file_date",
]

def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_lines")


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def line_total() -> Column:
    """quantity x unit_price on exact decimals, rounded half up to 4 places.

    Prices are doubles with two decimals; the cast goes through the double's
    shortest decimal text, so 7.56 is exactly 7.56 before multiplying.
    """
    exact = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(20,6)")
    return F.round(exact, 4)


def line_cost() -> Column:
    """unit_price x quantity as a double, the cost used by spending totals."""
    return F.col("unit_price") * F.col("quantity")


# ---------------------------------------------------------------- summaries

def exact_mean(total: Column) -> Column:
    """The mean of amounts with four decimals, rounded half up to two, once.

    Spark's own mean is rounded before: 0.0049999999 would become 0.005 and then 0.01.
    """
    parts, n = F.abs(F.sum(total)) * 10000, F.count(total)
    cents = F.call_function("div", parts + 50 * n, 100 * n)
    return F.when(n > 0, F.signum(F.sum(total)) * cents / 100)


def sales_summary(df: DataFrame, key: str, *, with_spread: bool = False) -> DataFrame:
    """Counts, total, mean and extremes of line totals per ``key``."""
    t = line_total().alias("_total")
    base = df.select(key, "quantity", "customer_id", t)
    total = F.col("_total")
    measures = [
        F.count("quantity").alias("qcount"),
        F.count(total).alias("tcount"),
        F.round(F.sum(total), 2).cast("double").alias("total_sales"),
        exact_mean(total).cast("double").alias("avg_sales"),
        F.min(total).cast("double").alias("lowest_sale"),
        F.max(total).cast("double").alias("max_sale"),
    ]
    if with_spread:
        measures += [
            F.round(F.stddev_samp(total.cast("double")), 2).alias("sale_std"),
            F.min("customer_id").alias("first_customer"),
            F.max("customer_id").alias("last_customer"),
            F.count("customer_id").alias("lines_with_customer"),
        ]
    return base.groupBy(key).agg(*measures)


def invoice_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice number: line counts, total, mean, lowest and highest line value."""
    return sales_summary(lines(spark, tables_dir), "invoice_no")


def country_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: the invoice measures plus spread, smallest and largest
    customer id, and lines with a known customer."""
    return sales_summary(lines(spark, tables_dir), "country", with_spread=True)


_TOTAL_SQL = "ROUND(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(20,6)), 4)"
# Mean of the 4-place totals rounded half up to 2 places, in exact integer arithmetic.
_MEAN_SQL = (
    "CAST(SIGN(SUM(t)) * ((ABS(CAST(SUM(t) * 10000 AS HUGEINT)) + 50 * COUNT(t)) // (100 * COUNT(t)))"
    " AS DOUBLE) / 100"
)

INVOICE_SALES_SUMMARY_SQL = f"""
SELECT invoice_no, COUNT(quantity) AS qcount, COUNT(t) AS tcount,
       CAST(ROUND(SUM(t), 2) AS DOUBLE) AS total_sales,
       {_MEAN_SQL} AS avg_sales,
       CAST(MIN(t) AS DOUBLE) AS lowest_sale, CAST(MAX(t) AS DOUBLE) AS max_sale
FROM (SELECT invoice_no, quantity, {_TOTAL_SQL} AS t FROM retail_lines)
GROUP BY invoice_no
"""

COUNTRY_SALES_SUMMARY_SQL = f"""
SELECT country, COUNT(quantity) AS qcount, COUNT(t) AS tcount,
       CAST(ROUND(SUM(t), 2) AS DOUBLE) AS total_sales,
       {_MEAN_SQL} AS avg_sales,
       CAST(MIN(t) AS DOUBLE) AS lowest_sale, CAST(MAX(t) AS DOUBLE) AS max_sale,
       ROUND(STDDEV_SAMP(CAST(t AS DOUBLE)), 2) AS sale_std,
       MIN(customer_id) AS first_customer, MAX(customer_id) AS last_customer,
       COUNT(customer_id) AS lines_with_customer
FROM (SELECT country, quantity, customer_id, {_TOTAL_SQL} AS t FROM retail_lines)
GROUP BY country
"""


# ---------------------------------------------------------------- daily spend

def daily_spend(df: DataFrame, duration: str = "1 day") -> DataFrame:
    """Sum of unit_price x quantity per customer and tumbling time window.

    Shared by the batch job and the streaming job, so both compute the same thing.
    A null customer is a group of its own.
    """
    return (
        df.groupBy("customer_id", F.window("invoice_date", duration).alias("w"))
        .agg(F.sum(line_cost()).alias("total_cost"))
        .select(
            "customer_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total_cost",
        )
    )


def daily_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spending per calendar day, over all lines."""
    return daily_spend(lines(spark, tables_dir).select("customer_id", "invoice_date", "unit_price", "quantity"))


DAILY_CUSTOMER_SPEND_SQL = """
SELECT customer_id, date_trunc('day', invoice_date) AS window_start,
       date_trunc('day', invoice_date) + INTERVAL 1 DAY AS window_end,
       SUM(unit_price * quantity) AS total_cost
FROM retail_lines
GROUP BY customer_id, date_trunc('day', invoice_date)
"""


# ---------------------------------------------------------------- line counts

def invoice_customer_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (invoice, customer) and per invoice.

    The per-invoice figure is a window over the already aggregated pairs, so it
    shuffles one row per pair, not one per line.
    """
    pairs = lines(spark, tables_dir).groupBy("invoice_no", "customer_id").agg(F.count(F.lit(1)).alias("line_count"))
    return pairs.select(
        "invoice_no",
        "customer_id",
        "line_count",
        F.sum("line_count").over(Window.partitionBy("invoice_no")).alias("invoice_line_count"),
    )


INVOICE_CUSTOMER_LINE_COUNTS_SQL = """
SELECT invoice_no, customer_id, COUNT(*) AS line_count,
       CAST(SUM(COUNT(*)) OVER (PARTITION BY invoice_no) AS BIGINT) AS invoice_line_count
FROM retail_lines
GROUP BY invoice_no, customer_id
"""


# ---------------------------------------------------------------- ranks

def customer_day_quantity_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each customer's lines within a day by quantity (descending, nulls last).

    The running largest quantity from the group's start is the group's maximum;
    the running smallest is the line's own quantity (the group minimum for null
    quantities, which sort last).
    """
    df = (
        lines(spark, tables_dir)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.to_date("invoice_date").alias("date"), "quantity")
    )
    ranked = descending_ranks(
        df, ["customer_id", "date"], "quantity",
        rank="quantity_rank", dense_rank="quantity_dense_rank", group_max="max_quantity", group_min="_group_min",
    )
    return ranked.select(
        "customer_id", "date", "quantity", "quantity_rank", "quantity_dense_rank", "max_quantity",
        F.coalesce(F.col("quantity"), F.col("_group_min")).alias("min_quantity"),
    )


CUSTOMER_DAY_QUANTITY_RANKS_SQL = """
SELECT customer_id, CAST(invoice_date AS DATE) AS date, quantity,
       CAST(RANK() OVER w AS INTEGER) AS quantity_rank,
       CAST(DENSE_RANK() OVER w AS INTEGER) AS quantity_dense_rank,
       MAX(quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_quantity,
       MIN(quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_quantity
FROM retail_lines
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, CAST(invoice_date AS DATE) ORDER BY quantity DESC NULLS LAST)
"""


def stock_day_price_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each product's lines within a day by unit price, with the day's
    highest, lowest and number of prices."""
    df = lines(spark, tables_dir).select(
        "stock_code", F.to_date("invoice_date").alias("date"), "description", "unit_price"
    )
    ranked = descending_ranks(
        df, ["stock_code", "date"], "unit_price", ["description"],
        rank="price_rank", dense_rank="price_dense_rank",
        group_max="max_price", group_min="min_price", group_count="price_count",
    )
    return ranked.select(
        "date", "stock_code", "description", "unit_price", "price_rank", "price_dense_rank",
        "max_price", "min_price", F.col("price_count").cast("long").alias("price_count"),
    )


STOCK_DAY_PRICE_RANKS_SQL = """
SELECT CAST(invoice_date AS DATE) AS date, stock_code, description, unit_price,
       CAST(RANK() OVER w AS INTEGER) AS price_rank,
       CAST(DENSE_RANK() OVER w AS INTEGER) AS price_dense_rank,
       MAX(unit_price) OVER g AS max_price, MIN(unit_price) OVER g AS min_price,
       COUNT(unit_price) OVER g AS price_count
FROM retail_lines
WINDOW w AS (PARTITION BY stock_code, CAST(invoice_date AS DATE) ORDER BY unit_price DESC NULLS LAST),
       g AS (PARTITION BY stock_code, CAST(invoice_date AS DATE))
"""


# ---------------------------------------------------------------- customer names

def _per_customer(df: DataFrame, keys: list[str], *measures: Column) -> DataFrame:
    """Aggregate lines of known customers before any join to the customer master."""
    return df.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(*measures)


def _with_last_name(per_customer: DataFrame, people: DataFrame) -> DataFrame:
    names = people.select(F.col("id").alias("customer_id"), "last_name")
    return per_customer.join(names, "customer_id")


def customer_quantity_by_last_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity bought per customer last name (as stored, spaces and case kept)."""
    per = _per_customer(lines(spark, tables_dir), [], F.sum("quantity").alias("q"))
    joined = _with_last_name(per, shoppers(spark, tables_dir))
    return joined.groupBy("last_name").agg(F.sum("q").cast("long").alias("total_quantity"))


CUSTOMER_QUANTITY_BY_LAST_NAME_SQL = """
SELECT s.last_name, CAST(SUM(r.quantity) AS BIGINT) AS total_quantity
FROM retail_lines r JOIN shoppers s ON r.customer_id = s.id
GROUP BY s.last_name
"""


def last_name_invoice_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, min and max quantity over every subset of (last name, invoice).

    level is the grouping id with last_name as the high bit: 0 per pair,
    1 per last name, 2 per invoice, 3 the grand total.  Lines are first reduced
    per (customer, invoice); sums, minima and maxima combine exactly.
    """
    per = _per_customer(
        lines(spark, tables_dir), ["invoice_no"],
        F.sum("quantity").alias("s"), F.min("quantity").alias("mn"), F.max("quantity").alias("mx"),
    )
    joined = _with_last_name(per, shoppers(spark, tables_dir))
    return joined.cube("last_name", "invoice_no").agg(
        F.grouping_id("last_name", "invoice_no").cast("int").alias("level"),
        F.sum("s").cast("long").alias("sum_quantity"),
        F.min("mn").alias("min_quantity"),
        F.max("mx").alias("max_quantity"),
    ).select("last_name", "invoice_no", "level", "sum_quantity", "min_quantity", "max_quantity")


LAST_NAME_INVOICE_CUBE_SQL = """
SELECT s.last_name, r.invoice_no, CAST(GROUPING(s.last_name, r.invoice_no) AS INTEGER) AS level,
       CAST(SUM(r.quantity) AS BIGINT) AS sum_quantity, MIN(r.quantity) AS min_quantity, MAX(r.quantity) AS max_quantity
FROM retail_lines r JOIN shoppers s ON r.customer_id = s.id
GROUP BY CUBE (s.last_name, r.invoice_no)
"""


def stock_last_name_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code, a map from customer last name to summed quantity.

    A map holds any number of names, also names that differ only in case.  Quantities are
    summed per (stock code, customer) before the names are joined.
    """
    people = shoppers(spark, tables_dir).withColumn("last_name", F.coalesce("last_name", F.lit("")))
    per = _per_customer(lines(spark, tables_dir), ["stock_code"], F.sum("quantity").alias("q"))
    by_name = _with_last_name(per, people).groupBy("stock_code", "last_name").agg(F.sum("q").cast("long").alias("q"))
    cells = F.array_sort(F.collect_list(F.struct("last_name", "q")))
    return by_name.groupBy("stock_code").agg(F.map_from_entries(cells).alias("quantity_by_last_name"))


# ---------------------------------------------------------------- top-k

def top_priced_purchases_in_country(spark: SparkSession, tables_dir: str, country: str = "Östmark", k: int = 20) -> DataFrame:
    """The ``k`` highest-priced lines of one country, in a total order."""
    df = lines(spark, tables_dir).where(F.col("country") == F.lit(country))
    order = [
        F.desc("unit_price"), F.asc("invoice_date"), F.asc("invoice_no"), F.asc("stock_code"), F.asc("quantity"),
        F.asc_nulls_first("description"), F.asc_nulls_first("customer_id"),
    ]
    return top_k(df, order, k).withColumn("position", F.col("position").cast("int"))


TOP_PRICED_PURCHASES_IN_COUNTRY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY unit_price DESC, invoice_date, invoice_no, stock_code, quantity,
                              description NULLS FIRST, customer_id NULLS FIRST) AS INTEGER) AS position,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, file_date
FROM retail_lines
WHERE country = 'Östmark'
QUALIFY position <= 20
"""
