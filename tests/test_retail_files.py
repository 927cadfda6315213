from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry.plans import retail_files as R
from quarry.plans.retail_sales import lines
from quarry.session import run_folder
from quarry.sources import export_text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(R.retail_csv_round_trip(spark, tables), tables, R.RETAIL_CSV_ROUND_TRIP_SQL)


def _brute_parse(line: str):
    """Independent reading of the export rules with Python's csv module."""
    if line == "" or line == export_text.EXPORT_HEADER:
        return None
    fields = next(csv.reader([line]))
    if len(fields) != 8:
        return "bad"
    inv, stock, desc, qty, when, price, cust, country = fields
    if not inv or not stock or not country:
        return "bad"
    if not re.fullmatch(r"[+-]?[0-9]+", qty) or not -(2**31) <= int(qty) < 2**31:
        return "bad"
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", price):
        return "bad"
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", when):
        return "bad"
    try:
        stamp = dt.datetime.strptime(when, "%m/%d/%Y %H:%M")
    except ValueError:
        return "bad"
    customer = None
    if cust:
        try:
            number = float(cust)
        except ValueError:
            return "bad"
        if not number.is_integer():
            return "bad"
        customer = int(number)
    return (inv, stock, desc or None, int(qty), stamp, float(price), customer, country)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_parse_matches_independent_parser(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = R.export_lines(spark, tables).collect()
    want_valid, want_bad = {}, set()
    for r in raw:
        out = _brute_parse(r.line)
        if out == "bad":
            want_bad.add((r.file_name, r.line_no))
        elif out is not None:
            want_valid[(r.file_name, r.line_no)] = out
    parsed = export_text.parse_export_lines(R.export_lines(spark, tables))
    got_valid = {
        (r.file_name, r.line_no): tuple(r)[2:]
        for r in export_text.valid_lines(parsed, ["file_name", "line_no"]).collect()
    }
    got_bad = {(r.file_name, r.line_no) for r in export_text.quarantined_lines(parsed, ["file_name", "line_no"]).collect()}
    assert got_bad == want_bad
    assert got_valid == want_valid
    assert want_bad, "the export data is expected to hold malformed lines"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_job_stores_valid_rows_and_quarantine(spark, data_root, folder):
    from quarry.session import run_folder

    tables = os.path.join(data_root, folder)
    out = run_folder(spark, "export-test")
    valid = R.parse_exports(R.export_lines(spark, tables), out)
    assert valid.columns == ["file_name", "line_no", *export_text.PARSED_COLUMNS]
    parsed = export_text.parse_export_lines(R.export_lines(spark, tables))
    keys = ["file_name", "line_no"]
    assert sorted(map(tuple, valid.collect())) == sorted(map(tuple, export_text.valid_lines(parsed, keys).collect()))
    bad = R.read_quarantine(spark, out)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, export_text.quarantined_lines(parsed, keys).collect()))


def test_field_count_respects_quotes(spark):
    # Made-up export lines with quoted commas and doubled quotes; the first two have eight fields.
    lines = ['a,"b,c",d,1,2,3,4,5', '"x ""y"", z",1,2,3,4,5,6,7', "a;b;c", 'a,"b,c",d', '"a"b,1,2,3,4,5,6,7', "1,2,3,4,5,6,7,8,9"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    wrong = export_text.parse_export_lines(df).where("reason = 'field_count'").collect()
    assert sorted(r.i for r in wrong) == [2, 3, 4, 5]


def test_date_texts_parse_by_pattern(spark):
    # Made-up date texts: valid ones, an impossible day, and a day above 12.
    df = spark.createDataFrame(
        [("9/24/2024 11:54", "2024-09-24", "2024-24-09", "24-09-24", "24_24_09"),
         ("10/5/2024 7:05", "2024-10-05", "2024-05-10", "05-10-24", "24_05_10"),
         ("2/30/2024 1:00", "2024-02-30", "2024-30-02", "30-02-24", "24_30_02")],
        "us_text string, iso_text string, p1_text string, p2_text string, p3_text string",
    )
    rows = {r.us_text: r for r in R.parse_date_texts(df).collect()}
    a = rows["9/24/2024 11:54"]
    assert a.iso_date == a.p1_date == a.p2_date == a.p3_date == dt.date(2024, 9, 24)
    assert a.us_timestamp == dt.datetime(2024, 9, 24, 11, 54) and a.iso_from_p1 is None and a.us_padded is None
    b = rows["10/5/2024 7:05"]
    assert b.iso_from_p1 == dt.date(2024, 5, 10) and b.us_padded == dt.datetime(2024, 10, 5, 7, 5)
    c = rows["2/30/2024 1:00"]
    assert c.iso_date is None and c.p1_date is None and c.us_timestamp is None
