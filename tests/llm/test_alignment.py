"""Token alignment against a plain version that lists every link; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.queries import BYTE_LEVEL, PIECES, tokenizer_path

TEXTS = [
    "The quick brown fox; the quicker fox!\n\n  Indented,\ttabbed", "Über naïve Façades — 東京 😀😀", "=" * 300, " " * 40, "\n", "x" * 5000,
    "The quick brown fox; the quicker fox!\n\n  Indented,\ttabbed", "<|endoftext|> and <s>control</s> names", "a▁b", "nul\x00byte", "", None,
]


def groups_of(text: str | None, spelled: dict[int, bytes]) -> list[tuple[list[int], list[int]]]:
    """Token ids of both sides between shared byte ends."""
    left = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    if not text:
        return []
    a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    pieces = [right.id_to_piece(i) for i in b]
    as_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
    if b"".join(spelled[i] for i in a) != f" {text}".encode() or b"".join(as_bytes) != f" {text}".encode():
        return []
    found, at_a, at_b, group = [], 0, 0, ([], [])
    rest = list(zip(b, as_bytes, strict=True))
    for i in a:
        group[0].append(i)
        at_a += len(spelled[i])
        while rest and at_b + len(rest[0][1]) <= at_a:
            token, own = rest.pop(0)
            group[1].append(token)
            at_b += len(own)
        if at_a == at_b:
            found.append(group)
            group = ([], [])
        elif rest and at_b + len(rest[0][1]) > at_a:
            continue
    return found


@pytest.fixture(scope="module")
def expected() -> list[list[tuple[list[int], list[int]]]]:
    standing = alignment._visible_bytes()
    vocabulary = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL)).get_vocab(with_added_tokens=False)
    spelled = {i: bytes(standing.get(c, 0) for c in token) for token, i in vocabulary.items()}
    return [groups_of(text, spelled) for text in TEXTS]


def aligned(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, part int, pairs string")
    return alignment.align_documents(docs.repartition(3), tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES))


def test_groups_and_links_equal_a_plain_version(spark, expected):
    rows = {r.doc_id: r for r in aligned(spark, TEXTS).collect()}
    assert len(rows) == len(TEXTS)
    for i, groups in enumerate(expected):
        row = rows[i]
        links = Counter(a << 32 | b for left, right in groups for a in left for b in right)
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert (row.n_groups, row.groups, row.n_links) == (len(groups), text, sum(links.values()))
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert dict(zip(row.pairs, row.pair_links, strict=True)) == links
    assert not expected[8] and not expected[10] and not expected[11] and expected[7]


def test_support_counts_documents(spark, expected):
    documents, best = Counter(), defaultdict(int)
    for groups in expected:
        documents.update({(a, b) for left, right in groups for a in left for b in right})
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = {r.doc_id: r for r in alignment.link_support(aligned(spark, TEXTS).drop("groups")).collect()}
    for i, groups in enumerate(expected):
        links = [(a, b) for left, right in groups for a in left for b in right]
        assert rows[i].n_best == sum(documents[pair] == best[pair[0]] for pair in links)
        assert rows[i].count_sum == sum(documents[pair] for pair in links)


def test_empty_table_and_long_white_space(spark):
    nothing = aligned(spark, TEXTS).where("false")
    assert alignment.link_support(nothing).count() == 0
    row = aligned(spark, [" " * 1_100_000 + "end"]).select("n_groups", F.size("pairs").alias("kinds")).first()
    assert row.n_groups and row.kinds


def test_windows_are_forgotten_in_time(monkeypatch):
    both = [alignment.Aligner(tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES)) for _ in range(2)]
    texts = [pa.array([f"word{i} again{i % 7}" for i in range(j, j + 50)]) for j in range(0, 200, 25)]
    kept = [both[0].texts(t) for t in texts]
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 2000)
    assert [both[1].texts(t) for t in texts] == kept
    assert len(both[1].known) < len(both[0].known)
    assert os.path.basename(tokenizer_path()) == "word_bpe_49k.json"
