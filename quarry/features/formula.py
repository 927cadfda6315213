"""Model-ready features from R-style formulas, and seeded train/test descriptions.

``RFormula`` indexes string columns by descending frequency (ties alphabetical),
one-hot encodes them without the last level, and indexes a string label the same
way.  Fitting only counts the distinct values of the string columns, a bounded
aggregate; the transform is a row-wise projection.
"""

from __future__ import annotations

import logging

from pyspark.ml.feature import RFormula, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.features.vectors import sparse_vector
from quarry.operators.ordering import global_positions

log = logging.getLogger(__name__)


def formula_features(df: DataFrame, formula: str, keep: list[str], *, as_array: bool = True) -> DataFrame:
    """Apply ``formula`` and return ``keep`` columns, ``features`` and ``label``."""
    model = RFormula(
        formula=formula, featuresCol="_features", labelCol="label", stringIndexerOrderType="frequencyDesc"
    ).fit(df)
    out = model.transform(df)
    features = vector_to_array("_features") if as_array else F.col("_features")
    return out.select(*keep, features.alias("features"), F.col("label").cast("double"))


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null, logging how many were dropped."""
    dropped = df.where(F.col(column).isNull()).count()
    log.warning("excluded %d rows with a null %s", dropped, column)
    return df.where(F.col(column).isNotNull())


def label_levels(df: DataFrame, column: str) -> list[str]:
    """Label values in index order (descending frequency, ties alphabetical)."""
    return list(StringIndexer(inputCol=column, outputCol="_i", stringOrderType="frequencyDesc").fit(df).labels)


def term_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value of the text columns with a number of its own, from 0: column, term, slot.

    The numbers follow the order of columns and terms and are given out in parallel; the
    dictionary is never gathered in one place.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("term")) for c in columns))
    terms = df.select(F.inline(pairs)).where("term is not null").distinct()
    return global_positions(terms, ["column", "term"], "slot")


#: Dictionaries of at most so many terms are sent to every task instead of moving the rows to them.
SENT_TERMS = 50_000


def dictionary_features(df: DataFrame, label: str, numeric: list[str], text: list[str], keep: list[str]) -> DataFrame:
    """Every input column in one sparse vector, with an indexed label.

    Suited to "label ~ everything else" over id-like text columns.  Numbers come first in the
    vector; then each distinct text of each column has a slot of its own, which no other shares.
    Nulls have no entry.  Columns with few terms are looked up first, so that their texts needn't
    move with the rows when the others are.
    """
    indexed = StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc").fit(df).transform(df)
    terms = term_dictionary(df, text)
    counts = {r["column"]: r["count"] for r in terms.groupBy("column").count().collect()}
    size = len(numeric) + sum(counts.values())
    for i, c in sorted(enumerate(text), key=lambda x: counts.get(x[1], 0)):
        slots = terms.where(F.col("column") == c).select(F.col("term").alias(f"_term{i}"), (F.col("slot") + len(numeric)).cast("int").alias(f"_slot{i}"))
        slots = F.broadcast(slots) if counts.get(c, 0) <= SENT_TERMS else slots
        indexed = indexed.join(slots, F.col(c) == F.col(f"_term{i}"), "left")
    entries = [F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(numeric)]
    entries += [F.struct(F.col(f"_slot{i}").alias("at"), F.lit(1.0).alias("value")) for i in range(len(text))]
    filled = F.array_sort(F.filter(F.array(*entries), lambda e: e["at"].isNotNull() & (e["value"] != 0)))
    features = sparse_vector(F.lit(size), F.col("_entries.at"), F.col("_entries.value"))
    return indexed.withColumn("_entries", filled).select(*keep, features.alias("features"), F.col("label").cast("double"))
