"""File jobs for invoice lines: CSV round trips, daily file loads, export parsing
and date texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.plans.retail_sales import LINE_COLUMNS, lines
from quarry.session import read_table, run_folder
from quarry.sources import export_text, files

# Declared schema of invoice lines in CSV form.
RETAIL_SCHEMA = (
    "invoice_no STRING, stock_code STRING, description STRING, quantity INT, invoice_date TIMESTAMP_NTZ, "
    "unit_price DOUBLE, customer_id BIGINT, country STRING, file_date DATE"
)

RETAIL_TYPES = {
    "invoice_no": "string", "stock_code": "string", "description": "string", "quantity": "int",
    "invoice_date": "timestamp_ntz", "unit_price": "double", "customer_id": "bigint", "country": "string",
    "file_date": "date",
}


def csv_round_trip(df: DataFrame, path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write lines as CSV with a header and read them back with the declared schema.

    Spaces, quotes, commas, non-ASCII text and microseconds survive; null and
    empty descriptions both read back as null.
    """
    files.write_csv(df.select(*LINE_COLUMNS), path, mode=mode)
    return files.read_csv(df.sparkSession, path, RETAIL_SCHEMA)


def retail_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "retail-csv")
    return csv_round_trip(lines(spark, tables_dir), out, mode="overwrite")


RETAIL_CSV_ROUND_TRIP_SQL = """
SELECT invoice_no, stock_code, NULLIF(description, '') AS description, quantity, invoice_date,
       unit_price, customer_id, country, file_date
FROM retail_lines
"""


def load_daily_files(spark: SparkSession, root: str, view: str = "retail_daily") -> DataFrame:
    """Read every daily CSV drop under ``root`` (``file_date=YYYY-MM-DD`` folders) in one
    scan, with a header and inferred types, and register it as a view.  Files may be compressed.

    Types are then pinned to the invoice-line schema: inference may pick int for
    customer ids, and invoice numbers stay text because of
    cancellation prefixes.
    """
    found = f"{root}/file_date=*/*.csv{{,.gz}}"
    clock = spark.newSession()
    clock.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    inferred = files.read_csv(clock, found, infer_schema=True, basePath=root).schema
    raw = files.read_csv(spark, found, inferred, basePath=root)
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in RETAIL_TYPES.items()])
    typed.createOrReplaceTempView(view)
    return spark.table(view)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_export_lines")


def parse_exports(export_rows: DataFrame, out_path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Parse export lines once and store them typed, split by validity; return the valid rows.

    One job parses every line and writes ``is_valid=true`` (typed rows) and
    ``is_valid=false`` (the quarantine: file, line number and raw line) under
    ``out_path``; the valid rows are then read back from Parquet, so the text is
    never parsed twice.
    """
    keys = ["file_name", "line_no"]
    parsed = export_text.parse_export_lines(export_rows)
    stored = parsed.select(
        *keys, *export_text.PARSED_COLUMNS, F.when(~F.col("is_valid"), F.col("line")).alias("line"), "is_valid"
    )
    stored.write.mode(mode).partitionBy("is_valid").parquet(out_path)
    back = export_rows.sparkSession.read.schema(stored.schema).parquet(out_path)
    return back.where(F.col("is_valid")).select(*keys, *export_text.PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Malformed lines stored by ``parse_exports``: file, line number and raw line."""
    schema = "file_name STRING, line_no INT, line STRING, is_valid BOOLEAN"
    return spark.read.schema(schema).parquet(out_path).where(~F.col("is_valid")).select("file_name", "line_no", "line")


def retail_export_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines from raw export text; malformed lines go to quarantine."""
    out = run_folder(spark, "export-quarantine")
    return parse_exports(export_lines(spark, tables_dir), out, mode="overwrite")


# Patterns in which invoice dates are written as text.
DATE_TEXT_PATTERNS = {
    "iso": "yyyy-MM-dd",
    "p1": "yyyy-dd-MM",
    "p2": "dd-MM-yy",
    "p3": "yy_dd_MM",
}


def parse_date_texts(texts: DataFrame) -> DataFrame:
    """Parse date texts in several patterns; text that is not a valid date gives null.

    Input columns: us_text (M/d/yyyy H:mm), iso_text, p1_text, p2_text, p3_text.
    iso_from_p1 reads the p1 text as ISO, which swaps day and month when the day
    is 12 or less; us_padded reads the US text with a two-digit month.
    """
    return texts.select(
        "us_text",
        dates.parse_date(F.col("iso_text"), DATE_TEXT_PATTERNS["iso"]).alias("iso_date"),
        dates.parse_date(F.col("p1_text"), DATE_TEXT_PATTERNS["p1"]).alias("p1_date"),
        dates.parse_date(F.col("p2_text"), DATE_TEXT_PATTERNS["p2"]).alias("p2_date"),
        dates.parse_date(F.col("p3_text"), DATE_TEXT_PATTERNS["p3"]).alias("p3_date"),
        dates.parse_timestamp(F.col("us_text"), dates.US_DATETIME).alias("us_timestamp"),
        dates.parse_date(F.col("p1_text")).alias("iso_from_p1"),
        dates.parse_timestamp(F.col("us_text"), "MM/d/yyyy H:mm").alias("us_padded"),
    )
