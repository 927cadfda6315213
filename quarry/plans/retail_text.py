"""Text, date, null-handling, nested-value and arithmetic jobs over invoice lines.

All of these are row-wise projections and filters: they run as narrow,
whole-stage-generated stages with no shuffle, so they scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates, text, udfs
from quarry.plans.retail_sales import LINE_COLUMNS, lines, shoppers

# ---------------------------------------------------------------- strings


def description_text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capitalised, lower and upper case, trimmed and padded forms of the description,
    and the country padded to fixed widths."""
    d = F.col("description")
    return lines(spark, tables_dir).select(
        d.alias("description"),
        F.initcap(d).alias("initcap"),
        F.lower(d).alias("lower"),
        F.upper(d).alias("upper"),
        F.ltrim(d).alias("ltrim"),
        F.rtrim(d).alias("rtrim"),
        F.trim(d).alias("trim"),
        F.lpad(d, 10, " ").alias("lpad10"),
        F.rpad(d, 10, " ").alias("rpad10"),
        text.pad_both("country", 20, "_", 25, "_").alias("padded_country"),
    )


DESCRIPTION_TEXT_CLEANUP_SQL = """
SELECT description,
       array_to_string(list_transform(string_split(description, ' '),
                       lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS initcap,
       lower(description) AS lower, upper(description) AS upper,
       ltrim(description, ' ') AS ltrim, rtrim(description, ' ') AS rtrim, trim(description, ' ') AS trim,
       lpad(description, 10, ' ') AS lpad10, rpad(description, 10, ' ') AS rpad10,
       lpad(rpad(country, 20, '_'), 25, '_') AS padded_country
FROM retail_lines
"""

# Colour names replaced by a generic term.
COLOUR_WORDS = ["BLACK", "WHITE", "RED", "GREEN", "BLUE"]


def description_material_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions mentioning METAL or WOOD, with materials and colours made generic."""
    d = F.col("description")
    df = lines(spark, tables_dir).where(d.contains("METAL") | d.contains("WOOD"))
    return df.select(
        "description",
        F.regexp_replace(d, "METAL", "MATERIAL").alias("metal"),
        F.regexp_replace(d, "WOOD", "MATERIAL").alias("wood"),
        text.replace_words(d, COLOUR_WORDS, "COLOR").alias("colour_free"),
    )


DESCRIPTION_MATERIAL_REPLACE_SQL = """
SELECT description,
       replace(description, 'METAL', 'MATERIAL') AS metal,
       replace(description, 'WOOD', 'MATERIAL') AS wood,
       regexp_replace(description, 'BLACK|WHITE|RED|GREEN|BLUE', 'COLOR', 'g') AS colour_free
FROM retail_lines
WHERE contains(description, 'METAL') OR contains(description, 'WOOD')
"""


def service_line_flags(df: DataFrame, codes: list[str], price_threshold: float, mention: str) -> DataFrame:
    """Stored predicate columns: is_service, is_expensive and not_expensive_price.

    A null description makes the mention test unknown, which counts as false.
    """
    is_service = F.col("stock_code").isin(codes)
    mentions = F.coalesce(F.col("description").contains(mention), F.lit(False))
    is_expensive = is_service & ((F.col("unit_price") > price_threshold) | mentions)
    return df.select(
        "invoice_no", "stock_code", "description", "unit_price",
        is_service.alias("is_service"),
        is_expensive.alias("is_expensive"),
        (F.col("unit_price") <= price_threshold).alias("not_expensive_price"),
    )


def expensive_service_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service lines (SHIPFEE) that cost over 600 or mention SHIPPING."""
    flagged = service_line_flags(lines(spark, tables_dir), ["SHIPFEE"], 600, "SHIPPING")
    return flagged.where(F.col("is_expensive"))


EXPENSIVE_SERVICE_LINES_SQL = """
SELECT invoice_no, stock_code, description, unit_price,
       stock_code IN ('SHIPFEE') AS is_service,
       TRUE AS is_expensive,
       unit_price <= 600 AS not_expensive_price
FROM retail_lines
WHERE stock_code IN ('SHIPFEE') AND (unit_price > 600 OR COALESCE(contains(description, 'SHIPPING'), FALSE))
"""


def description_leading_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions of three or more space-separated pieces and their first three pieces,
    ordered by the first piece, descending."""
    w = text.words("description")
    df = lines(spark, tables_dir).select("description", w.alias("_w")).where(F.size("_w") >= 3)
    out = df.select(
        "description",
        F.size("_w").cast("int").alias("word_count"),
        F.get("_w", 0).alias("word1"),
        F.get("_w", 1).alias("word2"),
        F.get("_w", 2).alias("word3"),
    )
    # The later keys let the range partitioner split a first word shared by many lines.
    return out.orderBy(F.desc("word1"), "word2", "word3", "description")


DESCRIPTION_LEADING_WORDS_SQL = """
SELECT description, CAST(len(w) AS INTEGER) AS word_count, w[1] AS word1, w[2] AS word2, w[3] AS word3
FROM (SELECT description, string_split(description, ' ') AS w FROM retail_lines WHERE description IS NOT NULL)
WHERE len(w) >= 3
"""


def description_word_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated piece of each description, with array tests."""
    w = text.words("description")
    df = lines(spark, tables_dir).select("invoice_no", "stock_code", "description", w.alias("_w"))
    return df.select(
        "invoice_no", "stock_code", "description",
        F.size("_w").cast("int").alias("word_count"),
        F.posexplode("_w").alias("position", "word"),
        F.get("_w", 0).alias("first_word"),
        F.array_contains("_w", "RED").alias("has_red"),
        F.get("_w", 4).alias("fifth_word"),
    ).select(
        "invoice_no", "stock_code", "description", "word_count",
        F.col("position").cast("int"), "word", "first_word", "has_red", "fifth_word",
    )


DESCRIPTION_WORD_EXPLODE_SQL = """
SELECT invoice_no, stock_code, description, CAST(len(w) AS INTEGER) AS word_count,
       CAST(pos - 1 AS INTEGER) AS position, w[pos] AS word, w[1] AS first_word,
       list_contains(w, 'RED') AS has_red, w[5] AS fifth_word
FROM (SELECT invoice_no, stock_code, description, string_split(description, ' ') AS w,
             unnest(generate_series(1, len(string_split(description, ' ')))) AS pos
      FROM retail_lines WHERE description IS NOT NULL)
"""

# ---------------------------------------------------------------- nested values


def line_struct_map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A struct and a one-entry map built from each line, read back by field and key.

    The map is null when the description is null: map keys can never be null.
    """
    d = F.col("description")
    df = lines(spark, tables_dir).select(
        "stock_code",
        F.struct("description", "invoice_no").alias("complex"),
        F.when(d.isNotNull(), F.create_map(d, F.col("invoice_no"))).alias("desc_map"),
        d.alias("_d"),
    )
    return df.select(
        "stock_code",
        "complex",
        F.col("complex").getField("description").alias("complex_description"),
        "desc_map",
        F.col("desc_map").getItem(F.col("_d")).alias("looked_up"),
        F.col("desc_map").getItem("NO SUCH ITEM").alias("missing"),
    )


def map_entries(df: DataFrame, column: str = "desc_map") -> DataFrame:
    """Expand a map column into key and value rows (none for null maps)."""
    return df.select(F.explode(column).alias("key", "value"))


def description_invoice_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maps from description to invoice number as key and value rows, one for each described line."""
    return map_entries(line_struct_map_columns(spark, tables_dir))


DESCRIPTION_INVOICE_ENTRIES_SQL = """
SELECT description AS key, invoice_no AS value FROM retail_lines WHERE description IS NOT NULL
"""

LINE_STRUCT_MAP_COLUMNS_SQL = """
SELECT stock_code,
       {'description': description, 'invoice_no': invoice_no} AS complex,
       description AS complex_description,
       CASE WHEN description IS NOT NULL THEN MAP([description], [invoice_no]) END AS desc_map,
       CASE WHEN description IS NOT NULL THEN invoice_no END AS looked_up,
       CASE WHEN description = 'NO SUCH ITEM' THEN invoice_no END AS missing
FROM retail_lines
"""

JSON_LINE_SCHEMA = "invoice_no STRING, stock_code STRING, description STRING, quantity INT"


def line_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line fields as JSON text (null fields omitted), read back by path, by key and by schema."""
    df = lines(spark, tables_dir).select(
        F.to_json(F.struct("invoice_no", "stock_code", "description", "quantity")).alias("json_text")
    )
    return df.select(
        "json_text",
        F.get_json_object("json_text", "$.invoice_no").alias("path_invoice"),
        F.json_tuple("json_text", "stock_code", "quantity").alias("key_stock", "key_quantity"),
        F.from_json("json_text", JSON_LINE_SCHEMA).alias("parsed"),
    )


# ---------------------------------------------------------------- dates


def invoice_ages(df: DataFrame, as_of: str) -> DataFrame:
    """Age of each (invoice, time) at ``as_of`` in calendar days, whole days, whole
    and fractional months, with dates a week either side and a mid-year flag."""
    t = F.col("invoice_date")
    ref = dates.as_of_timestamp(as_of)
    return df.select(
        "invoice_no",
        "invoice_date",
        dates.calendar_days(t, ref).alias("days_between"),
        dates.whole_units("DAY", t, ref).alias("whole_days"),
        dates.whole_units("MONTH", t, ref).alias("whole_months"),
        dates.fractional_months(t, ref).alias("months_between"),
        F.date_add(F.to_date(t), 7).alias("week_later"),
        F.date_sub(F.to_date(t), 7).alias("week_earlier"),
        (t > F.to_timestamp_ntz(F.lit("2024-06-30 00:00:00"))).alias("after_mid_year"),
    )


def invoice_age_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-15") -> DataFrame:
    """Ages of every distinct (invoice, invoice time) at a fixed as-of date."""
    distinct = lines(spark, tables_dir).select("invoice_no", "invoice_date").distinct()
    return invoice_ages(distinct, as_of)


INVOICE_AGE_AS_OF_SQL = """
WITH d AS (SELECT DISTINCT invoice_no, invoice_date FROM retail_lines),
p AS (
  SELECT invoice_no, invoice_date, TIMESTAMP '2025-01-15 00:00:00' AS r,
         (2025 - year(invoice_date)) * 12 + (1 - month(invoice_date)) AS mdiff,
         day(invoice_date) AS dd,
         epoch(invoice_date) - epoch(date_trunc('day', invoice_date)) AS secs,
         invoice_date = last_day(invoice_date) AS start_month_end
  FROM d)
SELECT invoice_no, invoice_date,
       CAST(date_diff('day', CAST(invoice_date AS DATE), DATE '2025-01-15') AS INTEGER) AS days_between,
       CAST(floor((epoch(r) - epoch(invoice_date)) / 86400) AS BIGINT) AS whole_days,
       CAST(mdiff - CASE WHEN dd > 15 OR (dd = 15 AND secs > 0) THEN 1 ELSE 0 END AS BIGINT) AS whole_months,
       round(CASE WHEN dd = 15 THEN CAST(mdiff AS DOUBLE)
                  ELSE mdiff + ((15 - dd) * 86400.0 - secs) / (31 * 86400.0) END, 8) AS months_between,
       CAST(invoice_date AS DATE) + 7 AS week_later,
       CAST(invoice_date AS DATE) - 7 AS week_earlier,
       invoice_date > TIMESTAMP '2024-06-30 00:00:00' AS after_mid_year
FROM p
"""

# ---------------------------------------------------------------- nulls


def retail_null_handling(spark: SparkSession, tables_dir: str, hot_customer: int = 100017) -> DataFrame:
    """Defaults and tests for missing description, customer and zero quantities."""
    df = lines(spark, tables_dir)
    complete = F.lit(True)
    for c in LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return df.select(
        "invoice_no",
        F.coalesce("description", "stock_code").alias("description_or_code"),
        F.ifnull(F.col("customer_id"), F.lit(0).cast("long")).alias("customer_or_zero"),
        F.nvl2(F.col("customer_id"), F.lit("known"), F.lit("guest")).alias("customer_label"),
        F.nullif(F.col("quantity"), F.lit(0)).alias("quantity_or_null"),
        F.col("customer_id").eqNullSafe(hot_customer).alias("customer_matches_hot"),
        complete.alias("complete_row"),
    )


def null_filter_counts(df: DataFrame) -> DataFrame:
    """Rows, and rows removed by dropping rows with any null and with all nulls, in one pass."""
    any_null = F.lit(False)
    all_null = F.lit(True)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
        all_null = all_null & F.col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("removed_any"),
        F.count_if(all_null).alias("removed_all"),
    )


RETAIL_NULL_HANDLING_SQL = """
SELECT invoice_no,
       COALESCE(description, stock_code) AS description_or_code,
       COALESCE(customer_id, 0) AS customer_or_zero,
       CASE WHEN customer_id IS NOT NULL THEN 'known' ELSE 'guest' END AS customer_label,
       NULLIF(quantity, 0) AS quantity_or_null,
       customer_id IS NOT DISTINCT FROM 100017 AS customer_matches_hot,
       (invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
        AND invoice_date IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL
        AND country IS NOT NULL AND file_date IS NOT NULL) AS complete_row
FROM retail_lines
"""


def shopper_null_fill(spark: SparkSession, tables_dir: str, fill: str = "Unknown") -> DataFrame:
    """Missing professions filled with a default, and ' Retired' (exactly) replaced by 'Retired'."""
    df = shoppers(spark, tables_dir).na.fill({"profession": fill})
    return df.na.replace({" Retired": "Retired"}, subset=["profession"]).select(
        "id", "first_name", "last_name", "profession"
    )


SHOPPER_NULL_FILL_SQL = """
SELECT id, first_name, last_name,
       CASE WHEN profession IS NULL THEN 'Unknown' WHEN profession = ' Retired' THEN 'Retired' ELSE profession END
         AS profession
FROM shoppers
"""

# ---------------------------------------------------------------- arithmetic


def price_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, powers, roots, remainders and half-up and half-even rounding of prices."""
    q, p = F.col("quantity"), F.col("unit_price")
    total = q * p
    return lines(spark, tables_dir).select(
        "quantity",
        "unit_price",
        total.alias("total"),
        (F.pow(total, 2) + 5).alias("squared_plus_five"),
        F.when(q >= 0, F.sqrt(q)).alias("sqrt_quantity"),
        (q % 7).alias("quantity_mod_7"),
        F.try_divide(p, q).alias("price_per_unit_qty"),
        F.round(p, 1).alias("round_half_up"),
        F.bround(p, 1).alias("round_half_even"),
    )


PRICE_ROUNDING_SQL = """
SELECT quantity, unit_price, quantity * unit_price AS total,
       power(quantity * unit_price, 2) + 5 AS squared_plus_five,
       CASE WHEN quantity >= 0 THEN sqrt(quantity) END AS sqrt_quantity,
       quantity % 7 AS quantity_mod_7,
       CASE WHEN quantity <> 0 THEN unit_price / quantity END AS price_per_unit_qty,
       CAST(round(CAST(unit_price AS DECIMAL(18,6)), 1) AS DOUBLE) AS round_half_up,
       CAST(round_even(CAST(unit_price AS DECIMAL(18,6)), 1) AS DOUBLE) AS round_half_even
FROM retail_lines
"""


def cubed_quantity_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity cubed by a user function, as a column function and through SQL."""
    name = udfs.register_cube(spark)
    df = lines(spark, tables_dir).select("quantity")
    return df.select(
        "quantity",
        udfs.apply_cube("quantity").alias("cubed"),
        udfs.apply_cube_long("quantity").alias("cubed_long"),
        F.expr(f"{name}(CAST(quantity AS DOUBLE))").alias("cubed_sql"),
    )


CUBED_QUANTITY_UDF_SQL = """
SELECT quantity, CAST(quantity AS DOUBLE) ** 3 AS cubed,
       CAST(quantity AS BIGINT) * quantity * quantity AS cubed_long,
       CAST(quantity AS DOUBLE) ** 3 AS cubed_sql
FROM retail_lines
"""
