"""The manifest against a tree built level by level; all rows are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "key bigint, tree string, text string, position string, _tie int"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and for each leaf all siblings, itself included, and its place, from below."""
    ways, of, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + manifest.ARITY] for i in range(0, len(nodes), manifest.ARITY)]
        for leaf, node in enumerate(of):
            ways[leaf].append((runs[node // manifest.ARITY], node % manifest.ARITY))
            of[leaf] = node // manifest.ARITY
        nodes = [digest(*run) for run in runs]
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, tree, text, *_ in rows:
        groups[tree].append((key, digest(written(key), written(text)), digest(written(key), written("x"))))
    order = sorted(groups, key=lambda tree: (tree is not None, (tree or "").encode()))
    built = {}
    for tree in order:
        groups[tree].sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
        built[tree] = plain_tree([leaf for _, leaf, _ in groups[tree]])
    root, tops = plain_tree([built[tree][0] for tree in order])
    found = []
    for tree, top in zip(order, tops, strict=True):
        for (key, leaf, changed), way in zip(groups[tree], built[tree][1], strict=True):
            others, folded = [], changed
            for run, place in way + top:
                others += run[:place] + run[place + 1 :]
                folded = digest(*run[:place], folded, *run[place + 1 :])
            found.append((key, leaf, built[tree][0], root, digest(*others), folded))
    return sorted(found, key=str)


def built_manifest(spark, rows: list[tuple], height: int = 7) -> list[tuple]:
    frame = spark.createDataFrame(rows, SCHEMA)
    leaves = frame.select("key", "tree", manifest.row_digest(F.col("key"), F.col("text")).alias("leaf"),
                          manifest.row_digest(F.col("key"), F.lit("x")).alias("changed"))
    return sorted(map(tuple, manifest.merkle_manifest(leaves, height).collect()), key=str)


@pytest.mark.parametrize("height", [2, 7])
def test_manifest_equals_a_plain_tree(spark, height):
    sizes = {None: 5, "": 1, "a": 29, "é": 3, "Z": 2}
    rows = [(i * 7 % 31, tree, f"text {i}" * (i % 3), "p", 1) for tree, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None), (3, "a", "x", "p", 1), (3, "a", "x", "p", 1), (9, "a", "long " * 50_000, "p", 1)]
    found = built_manifest(spark, rows, height)
    assert found == plain_manifest(rows)
    assert sum(folded == root for *_, root, _, folded in found) == sum(text == "x" for _, _, text, *_ in rows)


def test_lone_row_and_empty_table(spark):
    [(_, leaf, subroot, root, proof, _)] = built_manifest(spark, [(1, "a", "t", "p", 1)])
    assert leaf == subroot == root and proof == digest("")
    assert built_manifest(spark, []) == []


def test_a_parent_goes_on_from_its_kept_state():
    children = [digest(c) for c in "abc"]
    parent = manifest.Parent(children)
    for place in range(3):
        changed = [*children[:place], digest("new"), *children[place + 1 :]]
        assert parent.replaced(place, digest("new")) == digest(*changed)
        assert parent.siblings(place) == "".join(children[:place] + children[place + 1 :])
