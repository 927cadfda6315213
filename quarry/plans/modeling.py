"""Feature preparation, model training and scoring jobs.

Samples (``ml_samples``) carry a colour, two values and a good/bad label;
``feature_rows`` carry integer columns and three-element feature arrays;
invoice lines are prepared for predicting their country.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.features import classifier, formula, vectors
from quarry.operators.sampling import label_splits
from quarry.plans.retail_sales import lines
from quarry.session import read_table, run_folder


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ml_samples")


# ---------------------------------------------------------------- formulas


def ml_formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label from ``lab ~ color + value1 + value2`` (null colours excluded)."""
    df = formula.drop_null_rows(samples(spark, tables_dir), "color")
    return formula.formula_features(df, "lab ~ color + value1 + value2", ["sample_id"])


def ml_formula_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features from ``lab ~ . + color:value1 + color:value2``, where ``.`` leaves out the id."""
    df = formula.drop_null_rows(samples(spark, tables_dir), "color")
    return formula.formula_features(df, "lab ~ . - sample_id + color:value1 + color:value2", ["sample_id"])


def country_label_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines prepared for predicting country from unit price and quantity."""
    df = lines(spark, tables_dir).select("invoice_no", "stock_code", "unit_price", "quantity", "country")
    return formula.formula_features(df, "country ~ unit_price + quantity", ["invoice_no", "stock_code"])


def country_all_columns_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines prepared for predicting country from every other column.

    Each distinct text or id has a slot of its own in a sparse vector, by a dictionary that grows
    with the data and stays distributed; the invoice time enters as epoch seconds and the file
    day as text.
    """
    df = lines(spark, tables_dir).select(
        "invoice_no", "stock_code", "description", "quantity", "unit_price", "country",
        F.col("customer_id").cast("string").alias("customer"),
        F.unix_timestamp(F.col("invoice_date").cast("timestamp")).cast("double").alias("invoice_time"),
        F.col("file_date").cast("string").alias("file_day"),
    )
    text = ["invoice_no", "stock_code", "description", "customer", "file_day"]
    return formula.dictionary_features(df, "country", ["quantity", "unit_price", "invoice_time"], text, ["invoice_no", "stock_code"])


# ---------------------------------------------------------------- split and describe

SUMMARIES = ["count", "mean", "stddev", "min", "max"]


def describe_parts(df: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of ``columns`` for every part, as doubles.

    One grouped aggregate over all parts, reshaped to one row per (part, statistic).
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count_{c}"), F.avg(x).alias(f"mean_{c}"),
            F.stddev_samp(x).alias(f"stddev_{c}"), F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}"),
        ]
    stats = df.groupBy(part).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}_{c}").alias(c) for c in columns]) for s in SUMMARIES
    ])
    return stats.select(part, F.inline(rows))


def ml_train_test_describe(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of the samples and a description of each part."""
    labelled = label_splits(samples(spark, tables_dir), [0.7, 0.3], seed, "_part", ["sample_id"])
    named = labelled.withColumn("split", F.when(F.col("_part") == 0, "train").otherwise("test"))
    return describe_parts(named, "split", ["value1", "value2"])


# ---------------------------------------------------------------- classifier

LAB_FORMULA = "lab ~ color + value1 + value2"


def train_lab_classifier(df: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Train and tune on 70% of the samples, save, reload and score the other 30%."""
    train_rows, held_out = classifier.held_out_split(df, [0.7, 0.3], seed)
    trained = classifier.train(train_rows, LAB_FORMULA, "lab", seed)
    trained.save(model_path)
    reloaded = classifier.TrainedClassifier.load(model_path)
    return reloaded.score(held_out, ["sample_id", "lab"], "good")


def lab_classifier_training(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    df = formula.drop_null_rows(samples(spark, tables_dir), "color")
    return train_lab_classifier(df, run_folder(spark, "lab-model"), seed)


def saved_model_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every sample with a colour using a saved, tuned classifier.

    Without ``model_path`` a model is first trained and saved, as a stand-in for
    one produced earlier.
    """
    df = formula.drop_null_rows(samples(spark, tables_dir), "color")
    if model_path is None:
        model_path = run_folder(spark, "lab-model")
        train_rows, _ = classifier.held_out_split(df, [0.7, 0.3], 42)
        classifier.train(train_rows, LAB_FORMULA, "lab", 42).save(model_path)
    return classifier.TrainedClassifier.load(model_path).score(df, ["sample_id", "lab"], "good")


# ---------------------------------------------------------------- scaling and vectors


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer columns assembled into an array; feature arrays scaled to unit variance
    and to z-scores."""
    df = read_table(spark, tables_dir, "feature_rows")
    assembled = vectors.assemble(df, ["int1", "int2", "int3"], "assembled")
    unit = vectors.scale(assembled, "features", "unit_scaled", with_mean=False)
    both = vectors.scale(unit, "features", "standardized", with_mean=True)
    return both.select("row_id", "assembled", "unit_scaled", "standardized")


def _scaled_sql(i: int) -> str:
    return f"CASE WHEN s{i} = 0 THEN 0.0 ELSE features[{i}] / s{i} END"


def _standard_sql(i: int) -> str:
    return f"CASE WHEN s{i} = 0 THEN 0.0 ELSE (features[{i}] - m{i}) / s{i} END"


FEATURE_SCALING_SQL = f"""
SELECT row_id,
       CASE WHEN int3 IS NULL THEN NULL
            ELSE [CAST(int1 AS DOUBLE), CAST(int2 AS DOUBLE), CAST(int3 AS DOUBLE)] END AS assembled,
       [{_scaled_sql(1)}, {_scaled_sql(2)}, {_scaled_sql(3)}] AS unit_scaled,
       [{_standard_sql(1)}, {_standard_sql(2)}, {_standard_sql(3)}] AS standardized
FROM feature_rows,
     (SELECT AVG(features[1]) AS m1, AVG(features[2]) AS m2, AVG(features[3]) AS m3,
             STDDEV_SAMP(features[1]) AS s1, STDDEV_SAMP(features[2]) AS s2, STDDEV_SAMP(features[3]) AS s3
      FROM feature_rows)
"""


def feature_vector_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays as dense and sparse vectors and back, with sparse indices and values."""
    df = read_table(spark, tables_dir, "feature_rows").select("row_id", "features")
    parts = df.select(
        "row_id", "features",
        F.size("features").cast("int").alias("size"),
        vectors.nonzero_indices("features").alias("nonzero_indices"),
        vectors.nonzero_values("features").alias("nonzero_values"),
    )
    sparse = vectors.sparse_vector(F.col("size"), F.col("nonzero_indices"), F.col("nonzero_values"))
    return parts.select(
        "row_id", "size", "nonzero_indices", "nonzero_values",
        vector_to_array(vectors.dense_vector("features")).alias("dense_back"),
        vector_to_array(sparse).alias("sparse_back"),
    )


FEATURE_VECTOR_ARRAYS_SQL = """
SELECT row_id, CAST(len(features) AS INTEGER) AS size,
       CAST(list_filter(generate_series(0, len(features) - 1), lambda i: features[i + 1] <> 0) AS INTEGER[])
         AS nonzero_indices,
       list_filter(features, lambda x: x <> 0) AS nonzero_values,
       features AS dense_back, features AS sparse_back
FROM feature_rows
"""

# ---------------------------------------------------------------- SQL stages

CUSTOMER_TOTALS_STATEMENT = (
    "SELECT customer_id, SUM(quantity) AS sum_quantity, SUM(unit_price) AS sum_unit_price, "
    "COUNT(*) AS line_count FROM __THIS__ GROUP BY customer_id"
)

LINE_VALUES_STATEMENT = (
    "SELECT *, quantity * unit_price AS line_value, char_length(description) AS description_length FROM __THIS__"
)


def sql_stage_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A grouped SQL stage replacing described lines with per-customer totals."""
    df = lines(spark, tables_dir).where(F.col("description").isNotNull())
    return SQLTransformer(statement=CUSTOMER_TOTALS_STATEMENT).transform(df)


SQL_STAGE_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, CAST(SUM(quantity) AS BIGINT) AS sum_quantity, SUM(unit_price) AS sum_unit_price,
       COUNT(*) AS line_count
FROM retail_lines WHERE description IS NOT NULL GROUP BY customer_id
"""


def sql_stage_line_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL stage appending line value and description length to every line."""
    return SQLTransformer(statement=LINE_VALUES_STATEMENT).transform(lines(spark, tables_dir))


SQL_STAGE_LINE_VALUES_SQL = """
SELECT *, quantity * unit_price AS line_value, CAST(length(description) AS INTEGER) AS description_length
FROM retail_lines
"""
