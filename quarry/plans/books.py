"""Jobs over book text lines (``book_lines``): word and character counts, text-file
loads and a tokenise-count-scale feature pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, StandardScaler, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import space_run_word_count
from quarry.session import read_table, run_folder
from quarry.sources import files


def book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def line_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words on every line, splitting at runs of spaces (a leading space starts an empty word)."""
    return book_lines(spark, tables_dir).select("book_id", "line_no", space_run_word_count("text").alias("word_count"))


LINE_WORD_COUNTS_SQL = """
SELECT book_id, line_no,
       CAST(CASE WHEN text = '' THEN 1
                 WHEN rtrim(text, ' ') = '' THEN 0
                 ELSE len(regexp_split_to_array(rtrim(text, ' '), ' +')) END AS INTEGER) AS word_count
FROM book_lines
"""


def corpus_character_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters per book as if its lines were joined by newlines."""
    df = book_lines(spark, tables_dir)
    return df.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        (F.sum(F.char_length("text")) + F.count(F.lit(1)) - 1).cast("long").alias("character_count"),
    )


CORPUS_CHARACTER_COUNT_SQL = """
SELECT book_id, COUNT(*) AS line_count, CAST(SUM(length(text)) + COUNT(*) - 1 AS BIGINT) AS character_count
FROM book_lines
GROUP BY book_id
"""


# Letters with their combining marks; one apostrophe between two letters belongs to the word.
BOOK_WORD = r"(?:\p{L}\p{M}*+)++(?:['\u2019](?:\p{L}\p{M}*+)++)*+"


def book_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lower-case word with its occurrences and the lines and books that hold it."""
    found = F.array_sort(F.regexp_extract_all(F.lower("text"), F.lit(BOOK_WORD), F.lit(0)))
    # In sorted words, those that differ from the one before are the line's distinct words.
    new = lambda word, i: (i == 0) | (F.get("words", i - 1) != word)
    marked = F.transform("words", lambda word, i: F.struct(word.alias("word"), new(word, i).alias("first")))
    words = book_lines(spark, tables_dir).select("book_id", found.alias("words")).select("book_id", F.inline(marked))
    by_book = words.groupBy("word", "book_id").agg(F.count("*").alias("n"), F.count_if(F.col("first")).alias("in_lines"))
    return by_book.groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.sum("in_lines").alias("line_count"), F.count("book_id").alias("book_count")
    )


def load_book_files(spark: SparkSession, root: str) -> DataFrame:
    """All text files under ``root``, one row per physical line, with the file it came from."""
    return files.read_text_lines(spark, root)


def text_feature_pipeline(text_column: str = "text") -> Pipeline:
    """Tokenise, count characters and tokens, assemble the counts and standardise them.

    The tokenizer lower-cases and splits at each single whitespace character,
    keeping leading and inner empty tokens and dropping trailing ones.
    """
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text_column, outputCol="tokens"),
            SQLTransformer(
                statement=(
                    f"SELECT *, CAST(char_length({text_column}) AS INT) AS text_len, "
                    "CAST(size(tokens) AS INT) AS word_count FROM __THIS__"
                )
            ),
            VectorAssembler(inputCols=["text_len", "word_count"], outputCol="_features"),
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True),
        ]
    )


def line_features(df: DataFrame) -> DataFrame:
    """Tokens, counts, count vector and its z-scores for every line.

    Fitting the scaler is one aggregate pass for the means and deviations.
    """
    model = text_feature_pipeline().fit(df)
    out = model.transform(df)
    return out.select(
        "book_id", "line_no", "text", "tokens", "text_len", "word_count",
        vector_to_array("_features").alias("features"),
        vector_to_array("_scaled").alias("scaled"),
    )


def book_line_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Line features written as CSV (nested values as bracketed text), overwriting.

    They are computed once, into a typed copy that feeds both the CSV and the result.
    """
    computed = line_features(book_lines(spark, tables_dir))
    typed = run_folder(spark, "book-features-typed")
    computed.write.parquet(typed)
    features = spark.read.schema(computed.schema).parquet(typed)
    path = out_path or run_folder(spark, "book-features")
    files.write_csv(files.nested_as_text(features, ["tokens", "features", "scaled"]), path, mode="overwrite")
    return features
