"""Parse raw lines of invoice CSV exports into typed rows, quarantining bad lines.

Exports arrive as text lines (file name, line number, line).  Each data line is
parsed with Spark's CSV parser (``from_csv``: comma separator, double-quoted
fields, doubled quotes inside) and validated field by field.  Everything is a
column expression, so parsing runs in the scan stage with no shuffle and no
Python.  Lines failing any rule are kept, unparsed, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import US_DATETIME, parse_timestamp

# Header line of every export file.
EXPORT_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

EXPORT_FIELDS = ["f_invoice", "f_stock", "f_description", "f_quantity", "f_date", "f_price", "f_customer", "f_country"]

_PARSE_SCHEMA = ", ".join(f"{f} STRING" for f in EXPORT_FIELDS)
_PARSE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_WHOLE_NUMBER = r"^[+-]?([0-9]+([.]0*)?|[.]0+)$"
_US_DATETIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# One field: quoted, with doubled quotes inside, or unquoted; only a quote at the start opens a quoted one.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD}){{7}}$"


def parse_export_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse every non-empty, non-header line; adds typed columns, ``reason`` and ``is_valid``.

    ``reason`` names the first rule that a line breaks, else null: field_count (8 fields, quoted
    ones closed at their end), quantity (a 32-bit integer), price (a decimal number), date (a
    real M/d/yyyy H:mm), customer_id (empty or a 64-bit number without a fraction other than zeros) and missing_text (no
    invoice number, stock code or country).  Text is kept as written.
    """
    data = lines.where((F.col(line) != "") & (F.col(line) != EXPORT_HEADER))
    parsed = data.select("*", F.from_csv(F.col(line), _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_p")).select(
        *data.columns, "_p.*", F.col(line).rlike(_LINE).alias("_whole")
    )
    quantity = F.when(F.col("f_quantity").rlike(_INTEGER), F.col("f_quantity").try_cast("int"))
    price = F.when(F.col("f_price").rlike(_DECIMAL), F.col("f_price").try_cast("double"))
    stamp = F.when(F.col("f_date").rlike(_US_DATETIME), parse_timestamp(F.col("f_date"), US_DATETIME))
    number = F.when(F.col("f_customer").rlike(_WHOLE_NUMBER), F.col("f_customer").try_cast("decimal(38,0)"))
    customer = number.try_cast("bigint")
    no_customer = F.coalesce(F.col("f_customer"), F.lit("")) == ""
    empty = [F.coalesce(F.col(f), F.lit("")) == "" for f in ("f_invoice", "f_stock", "f_country")]
    reason = (
        F.when(~F.col("_whole"), "field_count")
        .when(quantity.isNull(), "quantity")
        .when(price.isNull(), "price")
        .when(stamp.isNull(), "date")
        .when(customer.isNull() & ~no_customer, "customer_id")
        .when(empty[0] | empty[1] | empty[2], "missing_text")
    )
    return parsed.select(
        *data.columns,
        F.col("f_invoice").alias("invoice_no"),
        F.col("f_stock").alias("stock_code"),
        F.nullif(F.col("f_description"), F.lit("")).alias("description"),
        quantity.alias("quantity"),
        stamp.alias("invoice_date"),
        price.alias("unit_price"),
        customer.alias("customer_id"),
        F.col("f_country").alias("country"),
        reason.alias("reason"),
        reason.isNull().alias("is_valid"),
    )


PARSED_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country",
]


def valid_lines(parsed: DataFrame, keys: list[str]) -> DataFrame:
    return parsed.where("is_valid").select(*keys, *PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    return parsed.where(~F.col("is_valid")).select(*keys, line)
