"""Vector assembly, scaling and conversion between arrays and ML vectors.

Scaling statistics come from one aggregate pass (Spark's ``Summarizer``); the
scaled columns are then a projection.  Vectors are returned as ``array<double>``
so they can be stored, compared and written by any sink.
"""

from __future__ import annotations

import logging

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

log = logging.getLogger(__name__)


def assemble(df: DataFrame, inputs: list[str], output: str) -> DataFrame:
    """Pack numeric columns into a double array; null when any input is null.

    ``VectorAssembler`` marks nulls as NaN under ``handleInvalid='keep'``; those
    rows are reported and their assembly set to null.
    """
    assembled = VectorAssembler(inputCols=inputs, outputCol="_vec", handleInvalid="keep").transform(df)
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | F.col(c).isNull()
    skipped = df.where(any_null).count()
    log.warning("assembly skipped for %d rows with a null input", skipped)
    return assembled.withColumn(output, F.when(~any_null, vector_to_array("_vec"))).drop("_vec")


def scale(df: DataFrame, array_column: str, output: str, *, with_mean: bool) -> DataFrame:
    """Divide each element by its sample deviation over all rows (0 where the
    deviation is 0), after subtracting its mean when ``with_mean``."""
    vec = df.withColumn("_in", array_to_vector(array_column))
    model = StandardScaler(inputCol="_in", outputCol="_out", withMean=with_mean, withStd=True).fit(vec)
    return model.transform(vec).withColumn(output, vector_to_array("_out")).drop("_in", "_out")


def nonzero_indices(array_column: str) -> Column:
    """Zero-based positions of the non-zero elements, ascending."""
    arr = F.col(array_column)
    positions = F.sequence(F.lit(0), F.size(arr) - 1)
    return F.when(F.size(arr) > 0, F.filter(positions, lambda i: F.get(arr, i) != 0)).otherwise(
        F.array().cast("array<int>")
    )


def nonzero_values(array_column: str) -> Column:
    arr = F.col(array_column)
    return F.filter(arr, lambda x: x != 0)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """A sparse ML vector from its size, indices and values; null if any of them is null.

    Spark has no SQL constructor for vectors, but reads them from JSON in the form in which it
    stores them (type 0 is sparse), without leaving the JVM.
    """
    stored = F.struct(F.lit(0).alias("type"), size.alias("size"), indices.alias("indices"), values.alias("values"))
    text = F.to_json(F.struct(stored.alias("vector")))
    parsed = F.from_json(text, StructType([StructField("vector", VectorUDT())]))["vector"]
    return F.when(size.isNotNull() & indices.isNotNull() & values.isNotNull(), parsed)


def dense_vector(array_column: str) -> Column:
    return array_to_vector(array_column)
