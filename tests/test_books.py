from __future__ import annotations

import math
import os
import re

import pytest

from oracle import assert_matches
from quarry.plans import books as B

ORACLES = [
    (B.line_word_counts, B.LINE_WORD_COUNTS_SQL),
    (B.corpus_character_count, B.CORPUS_CHARACTER_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def _tokens(text: str) -> list[str]:
    pieces = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if pieces == [""] and text != "":
        return []
    return pieces


def test_line_features_follow_token_rules_and_scale(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = B.book_line_features(spark, tables).collect()
    assert rows
    for r in rows:
        assert r.tokens == _tokens(r.text), r.text
        assert r.text_len == len(r.text) and r.word_count == len(r.tokens)
        assert r.features == [float(r.text_len), float(r.word_count)]
    for j in range(2):
        xs = [r.features[j] for r in rows]
        m = sum(xs) / len(xs)
        s = math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))
        for r in rows:
            assert math.isclose(r.scaled[j], (r.features[j] - m) / s, rel_tol=1e-9, abs_tol=1e-12)


def test_tokenizer_edge_cases(spark):
    # Made-up lines: empty, spaces only, leading space, tab, trailing spaces.
    texts = ["", "   ", " a B", "a\tb", "x  y  ", "Ünïcode Wörds"]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "book_id long, line_no int, text string")
    got = {r.text: r.tokens for r in B.line_features(df).collect()}
    assert got == {t: _tokens(t) for t in texts}
