from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quarry.functions.text import space_run_word_count
from quarry.plans import retail_text as T
from quarry.plans.retail_sales import lines

ORACLES = [
    (T.description_text_cleanup, T.DESCRIPTION_TEXT_CLEANUP_SQL),
    (T.description_material_replace, T.DESCRIPTION_MATERIAL_REPLACE_SQL),
    (T.expensive_service_lines, T.EXPENSIVE_SERVICE_LINES_SQL),
    (T.description_leading_words, T.DESCRIPTION_LEADING_WORDS_SQL),
    (T.description_word_explode, T.DESCRIPTION_WORD_EXPLODE_SQL),
    (T.line_struct_map_columns, T.LINE_STRUCT_MAP_COLUMNS_SQL),
    (T.description_invoice_entries, T.DESCRIPTION_INVOICE_ENTRIES_SQL),
    (T.invoice_age_as_of, T.INVOICE_AGE_AS_OF_SQL),
    (T.retail_null_handling, T.RETAIL_NULL_HANDLING_SQL),
    (T.shopper_null_fill, T.SHOPPER_NULL_FILL_SQL),
    (T.price_rounding, T.PRICE_ROUNDING_SQL),
    (T.cubed_quantity_udf, T.CUBED_QUANTITY_UDF_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_json_round_trip_restores_fields(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = T.line_json_round_trip(spark, tables)
    src = lines(spark, tables).select("invoice_no", "stock_code", "description", "quantity")
    back = out.select("parsed.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    row = out.first()
    assert row.path_invoice == row.parsed.invoice_no and row.key_stock == row.parsed.stock_code
    assert out.where(F.col("parsed.description").isNull() & F.col("json_text").contains('"description"')).count() == 0


def test_complete_rows_equal_drop_any(spark, data_root):
    tables = os.path.join(data_root, "odd")
    flags = T.retail_null_handling(spark, tables).where("complete_row").count()
    assert flags == lines(spark, tables).na.drop("any").count()
    counts = T.null_filter_counts(lines(spark, tables)).first()
    assert counts.rows - counts.removed_any == flags and counts.removed_all == 0


def test_word_count_follows_space_run_rules(spark):
    # Made-up lines: empty, only spaces, leading space, tabs and doubled spaces.
    cases = [("", 1), ("   ", 0), (" a b", 3), ("a  b ", 2), ("a\tb", 1), ("one", 1), ("\t", 1), (" ", 0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(space_run_word_count("t")).collect()]
    assert got == [n for _, n in cases]


def test_rounding_ties(spark):
    df = spark.createDataFrame([(2.25,), (2.35,), (-2.25,), (0.15,)], "unit_price double")
    r = df.select(F.round("unit_price", 1), F.bround("unit_price", 1)).collect()
    assert [tuple(x) for x in r] == [(2.3, 2.2), (2.4, 2.4), (-2.3, -2.2), (0.2, 0.2)]
