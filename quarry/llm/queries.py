"""The operators applied to whole tables, with production settings.

Each function takes a session and the folder that holds the tables documents, pages and labels.
Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import align_documents, link_support
from quarry.llm.likelihood import score_documents
from quarry.llm.lines import remove_repeated_lines
from quarry.llm.manifest import merkle_manifest, row_digest
from quarry.llm.mixing import Mix
from quarry.llm.packing import pack_documents
from quarry.llm.quality import score_quality
from quarry.llm.repetition import quality_rules
from quarry.llm.simhash import near_duplicate_documents
from quarry.llm.toxicity import score_toxicity
from quarry.llm.urls import BLOCKED_WORDS, RULES, judge_pages
from quarry.session import read_table

TOKENIZER, BYTE_LEVEL, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return Mix(read_table(spark, tables_dir, "documents")).sizes()


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, fold(F.col("doc_id"), 7, 2), tokenizer_path())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "rules.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL filters allow."""
    return judge_pages(read_table(spark, tables_dir, "pages"), RULES, BLOCKED_WORDS)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-copied lines removed: doc_id, text and removed_lines."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component it belongs to."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return score_toxicity(docs, labels, fold(F.col("doc_id"), 4, 2))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common the linked ids are."""
    aligned = align_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, with every second one checked after losing its line feeds."""
    docs = read_table(spark, tables_dir, "documents")
    unbroken = F.when(~fold(F.col("doc_id"), 2, 0), F.col("text")).otherwise(F.translate("text", "\n", ""))
    digest = lambda text: row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    rows = docs.select(
        F.col("doc_id").alias("key"), F.col("source").alias("tree"), digest(F.col("text")).alias("leaf"), digest(unbroken).alias("changed")
    )
    return merkle_manifest(rows).select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return score_quality(docs, labels, fold(F.col("doc_id"), 3, 1))
