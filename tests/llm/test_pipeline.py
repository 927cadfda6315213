"""All pipeline stages on made-up documents whose columns have awkward names."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, _key string, _print string, "
    "removed_lines string, row string, rules string, print string, key int, size int"
)


def test_stages_keep_foreign_columns_and_rows(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    rows = []
    for i in range(120):
        text = "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(8))
        rows += [(i, text, "en", source, len(text), f"k{i}", "p", "r", "w", "u", "q", i, 5) for source in ("a", "b")[: 1 + (i < 20)]]
    rows += [(500, None, None, None, None, *"kprwuq", 1, 1), (501, "", None, "a", 0, *"kprwuq", 1, 1)]
    docs = before = spark.createDataFrame(rows, SCHEMA)
    original = {row[0]: row for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, before, "").persist()
        assert docs.columns == before.columns, name
        for row in docs.collect():
            assert tuple(row)[5:] == original[row.doc_id][5:] and row.lang == "en" and row.n_chars == len(row.text)
        if name != "source mix":
            assert {row.doc_id for row in docs.collect()} == set(range(120)), name
        before = docs
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert packed and {row.doc_id for row in packed} == {row.doc_id for row in docs.collect()}
    assert corpus_pipeline.STAGES[1][1](spark, spark.createDataFrame(rows, SCHEMA), "").where("doc_id = 3").count() == 1


def test_run_on_a_table(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(90))
    rows = [(i, text(), "en", "ab"[i % 2], 0) for i in range(60)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(found.columns)
    assert 50 <= found.select("doc_id").distinct().count() <= 60
