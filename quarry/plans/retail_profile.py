"""Profiling, statistics, sampling and ordering jobs over invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators.ordering import last_rows, ntile, slice_rows
from quarry.operators.sampling import seeded_sample, split_shares
from quarry.plans.retail_sales import LINE_COLUMNS, lines
from quarry.session import partitions_for, read_table

# ---------------------------------------------------------------- statistics


def quantity_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, variances, deviations, skewness, kurtosis and extremes of quantity and unit price."""
    df = lines(spark, tables_dir)
    return df.agg(*profiling.moments("quantity", "q_"), *profiling.moments("unit_price", "p_"))


def _moments_sql(col: str, p: str) -> str:
    d = f"({col} - m_{p})"
    return f"""
       AVG({col}) AS {p}mean, VAR_POP({col}) AS {p}var_pop, VAR_SAMP({col}) AS {p}var_samp,
       STDDEV_POP({col}) AS {p}stddev_pop, STDDEV_SAMP({col}) AS {p}stddev_samp,
       CASE WHEN VAR_POP({col}) > 0 THEN AVG({d}*{d}*{d}) / POWER(AVG({d}*{d}), 1.5) END AS {p}skewness,
       CASE WHEN VAR_POP({col}) > 0 THEN AVG({d}*{d}*{d}*{d}) / POWER(AVG({d}*{d}), 2) - 3 END AS {p}kurtosis,
       MIN({col}) AS {p}min, MAX({col}) AS {p}max"""


QUANTITY_PRICE_MOMENTS_SQL = f"""
SELECT {_moments_sql("quantity", "q_")},
       {_moments_sql("unit_price", "p_")}
FROM retail_lines, (SELECT AVG(quantity) AS m_q_, AVG(unit_price) AS m_p_ FROM retail_lines)
"""


def quantity_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and sample and population covariance of quantity and unit price."""
    df = lines(spark, tables_dir).select(F.col("quantity").cast("double").alias("q"), "unit_price")
    return df.agg(
        profiling.correlation("q", "unit_price").alias("correlation"),
        F.covar_samp("q", "unit_price").alias("covar_samp"),
        F.covar_pop("q", "unit_price").alias("covar_pop"),
    )


QUANTITY_PRICE_CORRELATION_SQL = """
SELECT CASE WHEN COUNT(*) >= 2 AND VAR_POP(quantity) > 0 AND VAR_POP(unit_price) > 0
            THEN CORR(quantity, unit_price) END AS correlation,
       COVAR_SAMP(quantity, unit_price) AS covar_samp,
       COVAR_POP(quantity, unit_price) AS covar_pop
FROM retail_lines
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""


def price_deviation_from_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's distance and squared distance from the overall mean unit price."""
    df = lines(spark, tables_dir).select("invoice_no", "stock_code", "unit_price")
    return profiling.deviation_from_mean(df, "unit_price", "mean_price", "distance")


PRICE_DEVIATION_FROM_MEAN_SQL = """
SELECT invoice_no, stock_code, unit_price, m AS mean_price, unit_price - m AS distance,
       (unit_price - m) * (unit_price - m) AS distance_squared
FROM retail_lines, (SELECT AVG(unit_price) AS m FROM retail_lines)
"""

# Quartiles, the 99th percentile, deciles and ventiles, each listed once.
QUANTILE_PROBABILITIES = sorted(
    {0.25, 0.5, 0.75, 0.99}
    | {round(k / 10, 2) for k in range(1, 11)}
    | {round(k / 20, 2) for k in range(1, 21)}
)


def unit_price_quantiles(spark: SparkSession, tables_dir: str, rel_error: float = 0.05) -> DataFrame:
    """Unit-price cut points for quartiles, deciles and ventiles within a rank error."""
    return profiling.quantile_table(lines(spark, tables_dir), "unit_price", QUANTILE_PROBABILITIES, rel_error)


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values in every invoice-line column, null counted as a value."""
    return profiling.column_cardinality(lines(spark, tables_dir))


COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"
    f" AS distinct_values FROM retail_lines"
    for c in LINE_COLUMNS
)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of quantity, unit price and customer id, as text."""
    return lines(spark, tables_dir).describe("quantity", "unit_price", "customer_id")


DISTINCT_RSDS = (0.10, 0.05, 0.01)


def distinct_stock_codes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct stock codes beside estimates at target errors 10%, 5% and 1%."""
    return profiling.approx_distinct_counts(
        lines(spark, tables_dir), "stock_code", DISTINCT_RSDS, ["approx_rsd_10", "approx_rsd_05", "approx_rsd_01"]
    )


def invoice_code_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: its distinct stock codes and all its quantities, both sorted.

    Collected lists are bounded by the lines of one invoice.
    """
    return lines(spark, tables_dir).groupBy("invoice_no").agg(
        F.sort_array(F.collect_set("stock_code")).alias("stock_codes"),
        F.sort_array(F.collect_list("quantity")).alias("quantities"),
        F.count(F.lit(1)).alias("line_count"),
    )


INVOICE_CODE_SETS_SQL = """
SELECT invoice_no,
       COALESCE(list_sort(list(DISTINCT stock_code) FILTER (WHERE stock_code IS NOT NULL)), []) AS stock_codes,
       COALESCE(list_sort(list(quantity) FILTER (WHERE quantity IS NOT NULL)), []) AS quantities,
       COUNT(*) AS line_count
FROM retail_lines
GROUP BY invoice_no
"""

# ---------------------------------------------------------------- tiles, samples, splits


def price_quartile_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines cut into four equal runs by ascending unit price (NTILE(4)), without
    gathering the table into one task."""
    df = lines(spark, tables_dir).select("description", "unit_price")
    return ntile(df, ["unit_price"], 4, "quartile")


def line_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 5) -> DataFrame:
    """A seeded Bernoulli sample of about a tenth of the lines, without replacement."""
    return seeded_sample(lines(spark, tables_dir), fraction, seed)


def line_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and shares of a seeded 25/75 split of the lines."""
    return split_shares(lines(spark, tables_dir), [0.25, 0.75], 42)


# ---------------------------------------------------------------- identity and layout


def unique_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with a unique 64-bit id (partition index in the high bits)."""
    df = lines(spark, tables_dir)
    return df.select(F.monotonically_increasing_id().alias("line_id"), *LINE_COLUMNS)


def customer_hash_partitions(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition lines so that all lines of one customer share a partition.

    Guest lines have no customer to keep together, so they are spread by invoice
    instead of piling into the partition of the null key.  ``partition_id`` shows
    where each line landed.
    """
    df = lines(spark, tables_dir)
    n = partitions or partitions_for(df)
    key = F.coalesce(
        F.concat(F.lit("c:"), F.col("customer_id").cast("string")), F.concat(F.lit("g:"), F.col("invoice_no"))
    )
    return df.repartition(n, key).select(*LINE_COLUMNS, F.spark_partition_id().alias("partition_id"))


def retail_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line over all nine columns (nulls equal to nulls).

    Few lines are repeated, so they are dealt out before any are compared: a task then holds only
    the lines of its own partition.  Prices stay out of the key, since 0.0 and -0.0 are equal.
    """
    df = lines(spark, tables_dir)
    return df.repartition(partitions_for(df), *[c for c in df.columns if c != "unit_price"]).distinct()


RETAIL_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM retail_lines"

LINE_ORDER = [
    "invoice_date", "invoice_no", "stock_code", "quantity", "unit_price",
    "description", "customer_id", "country", "file_date",
]


def ordered_line_slices(spark: SparkSession, tables_dir: str, start: int = 1000, stop: int = 1100, last: int = 10) -> DataFrame:
    """Rows ``[start, stop)`` of the total line order, and the last rows in reverse."""
    df = lines(spark, tables_dir)
    middle = slice_rows(df, LINE_ORDER, start, stop).select(F.lit("slice").alias("part"), "position", *LINE_COLUMNS)
    tail = last_rows(df, [F.col(c) for c in LINE_ORDER], last).select(
        F.lit("last").alias("part"), "position", *LINE_COLUMNS
    )
    return middle.unionByName(tail)


_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in LINE_ORDER)
_ORDER_DESC_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in LINE_ORDER)

ORDERED_LINE_SLICES_SQL = f"""
SELECT 'slice' AS part, pos AS position, {", ".join(LINE_COLUMNS)}
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER_SQL}) - 1 AS pos FROM retail_lines)
WHERE pos >= 1000 AND pos < 1100
UNION ALL
SELECT 'last' AS part, pos AS position, {", ".join(LINE_COLUMNS)}
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER_DESC_SQL}) - 1 AS pos FROM retail_lines)
WHERE pos < 10
"""

COLOR_LABEL_CROSSTAB_SQL = """
SELECT COALESCE(color, 'null') AS color_lab,
       COUNT(*) FILTER (WHERE lab = 'bad') AS bad,
       COUNT(*) FILTER (WHERE lab = 'good') AS good
FROM ml_samples
GROUP BY COALESCE(color, 'null')
"""


def color_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of sample colour against label (null colour shown as 'null')."""
    return profiling.contingency_table(read_table(spark, tables_dir, "ml_samples"), "color", "lab")
