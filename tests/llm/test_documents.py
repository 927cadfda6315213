"""Operators on whole documents, against brute force; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import digests, likelihood, lines, mixing, packing, repetition, simhash, toxicity
from quarry.llm.queries import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, print string, rules int"


def some_text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(["er", "on", "th", "é", "ing", "x"]) * rng.randint(1, 2) + rng.choice("  \n ") for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)
    texts = [some_text(rng, rng.randint(1, 400)) for _ in range(40)]
    near = " ".join(f"word{i}" for i in range(300))
    texts += [None, "", " \n ", "one", "two words", texts[0], texts[0], near, near.replace("word7 ", "other "), some_text(rng, 9000)]
    return [(i, t, "en", [None, "a", "b"][i % 3], 0, "p", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def grouped(n: int, pairs: list[tuple[int, int]]) -> list[int]:
    """The smallest member of each item's component."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_simhash_components_equal_all_pairs(docs, rows):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {r.doc_id: r for r in simhash.near_duplicate_documents(docs).collect()}
    assert [int(found[i].fingerprint, 16) for i in range(len(rows))] == prints
    assert [found[i].component_id for i in range(len(rows))] == grouped(len(rows), pairs)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(grouped(len(rows), pairs)))


@pytest.mark.parametrize("radius", [1, 2, 3, 6])
def test_bit_planes_find_exactly_the_near_fingerprints(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    prints[100:] = prints[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    planes = simhash.BitPlanes(prints)
    for probe in prints[:50].tolist():
        want = sum(1 << i for i, p in enumerate(prints.tolist()) if (p ^ probe).bit_count() <= radius)
        assert planes.near(probe, radius, planes.all) == want


def test_words_encoded_in_runs_give_the_ids_of_whole_texts():
    # Made up for the test: names of special tokens, control characters and marks beside punctuation.
    texts = [
        "it's a.b 'S x.'s A.", "a<|endoftext|>b <|ENDOFTEXT|> c<|startoftext|>.", "don't!'re we're.", "",
        "x\u0301. \xe9\u2019. e.\u0338", "a_b-c 3.14 K.9 (a)b[c]d{e}~f`g^h", "\x00a\x01.b\x1c .c \x01", "\u0130. J\u030c. \xa0",
    ]
    coder = packing.encoder(tokenizer_path())
    for _ in range(2):
        ids, bounds = coder.texts(pa.array(texts), 1)
        for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
            assert ids[a:b].tolist() == [*coder.tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_known_words_are_looked_up_once():
    looked_up = []

    class Watched(dict):
        def get(self, word):
            looked_up.append(word)
            return super().get(word)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

        def __contains__(self, word):
            looked_up.append(word)
            return super().__contains__(word)

    coder = packing.WordEncoder(tokenizer_path())
    first = coder.words(["one ", "two "])
    coder.known = Watched(coder.known)
    assert coder.words(["two ", "one "]) == first[::-1]
    assert looked_up == ["two ", "one "]


def test_packed_pieces_give_back_every_token(docs, rows):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(tokenizer_path()), defaultdict(list)
    packed = packing.pack_documents(docs, tokenizer_path(), 256).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r.ids)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for piece in pieces[doc_id] for i in piece] == ids
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(r.length for r in packed) > 0.9 * 256 * len(sequences)


@pytest.mark.parametrize("least", [4, 16])
def test_quality_measures_equal_brute_force(least):
    rng = random.Random(3)
    texts = ["", "a", "a a a a a a", "x\n\nx\n  \n x"]
    texts += ["".join(rng.choice(["a", "b", "é c", "# ", "\n", " "]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += ["a b c d e f g h i x a b c d e f g h i y b c d e f g h i j", "a " * 30]
    found = repetition.measures(pa.array(texts), least)
    for row, text in enumerate(texts):
        words = WORD.findall(text)
        n = len(words)
        common = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n)
        longest = [max([common(i, j) for j in range(n) if j != i], default=0) for i in range(n)]
        spans = lambda least, of: {i + k for i in range(n) if longest[i] >= least for k in range(of(i))}
        lines_seen = [line for line in text.split("\n") if WORD.search(line)]
        want = [n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines_seen) - len(set(lines_seen)),
                len(spans(3, lambda i: 3)), len(spans(least, lambda i: longest[i])), max([x for x in longest if x >= least], default=0)]
        copies = {i + k for i in range(n) if any(common(i, j) >= 8 for j in range(i)) for k in range(8)}
        want.append(len(spans(least, lambda i: longest[i]) | copies))
        assert [int(found[name][row]) for name in repetition.MEASURES] == want


def test_quality_rules_keep_plain_and_drop_repeating_documents(spark):
    plain = " ".join(f"w{i}" for i in range(200))
    passage = " ".join(f"p{i}" for i in range(60))
    data = [(1, plain), (2, "too short"), (3, "same " * 100), (4, None), (5, f"{passage} {plain[:100]} {passage}"), (6, f"{passage}\n{plain * 3}")]
    found = {r.doc_id: r.rules for r in repetition.quality_rules(spark.createDataFrame(data, "doc_id int, text string")).collect()}
    assert {i for i, r in found.items() if r.kept} == {1}
    assert {i for i, r in found.items() if r.base_failed} >= {2, 3, 4}


def test_quality_rules_count_short_passages_that_return_often(spark):
    others = [f"w{i}" for i in range(110)]
    passage = [f"p{i}" for i in range(15)]
    often = [w for k in range(6) for w in [*passage, *others[18 * k : 18 * k + 18]]] + others[108:]
    once_more = [*passage, *others[:30], *passage]
    data = [(1, " ".join(often)), (2, " ".join(once_more))]
    found = {r.doc_id: r.rules for r in repetition.quality_rules(spark.createDataFrame(data, "doc_id int, text string")).collect()}
    assert not found[1].base_failed and not found[1].kept and found[1].n_copied_words == 75
    assert found[2].kept


def test_repeated_lines_leave_one_of_each_component(spark):
    base = "the first line of this made up corpus is long enough to have many shingles in it"
    data = [(3, f"{base}\nsecond"), (1, f"{base}!\n\nthird"), (2, None), (4, "second"), (5, ""), (6, "a\na\nb"), (None, base), (4, "second")]
    found = lines.remove_repeated_lines(spark.createDataFrame(data, "doc_id bigint, text string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == 7 and texts[None] == base and texts[2] is None
    assert texts[1] == "\nthird" and texts[3] == "second" and texts[4] == "" and texts[6] == "a\nb"


def test_similar_pairs_are_exact():
    rng = random.Random(5)
    some = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(60)] + ["x" * 50, "x" * 40]
    found = lines.similar_pairs(lines.shingle_sets(pa.array(some)), 0.3)
    sets = [{s[i : i + 8] for i in range(max(1, len(s) - 7))} for s in some]
    for i, one in enumerate(sets):
        for j, other in enumerate(sets):
            assert found[i, j] == (len(one & other) >= 0.3 * len(one | other))


def test_mix_comes_near_the_targets_and_repeats_nothing_too_often(spark):
    data = [(i, "w " * (i % 17), ["a", "b", "c", None][min(i % 8, 3)]) for i in range(4000)]
    docs = spark.createDataFrame(data, "doc_id int, text string, source string")
    mix = mixing.Mix(docs)
    found = mix.sizes().toPandas()
    sources = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(found) == 4000 and sources.target.sum() == pytest.approx(sources["size"].sum())
    assert (abs(sources.taken - sources.target) <= 40).all() and (found.taken <= 3 * found["size"]).all()
    assert found.sort_values("doc_id").taken.tolist() == mixing.Mix(docs).sizes().toPandas().sort_values("doc_id").taken.tolist()
    written = mix.documents(docs)
    assert written.columns == docs.columns
    assert sum(len(r.text.split()) for r in written.collect()) == found.taken.sum()


@pytest.mark.parametrize(("sources", "taken"), [([(1, 10)] * 9, [0, 10, 20] * 3), ([(2, 3), (2, 2)], [3, 6])])
def test_mix_takes_all_that_fits_before_a_document_that_does_not(spark, sources, taken):
    data = [(100 * s + i, "w " * size, f"s{s}") for s, (count, size) in enumerate(sources) for i in range(count)]
    docs = spark.createDataFrame(data, "doc_id int, text string, source string")
    mix = mixing.Mix(docs)
    found = mix.sizes().groupBy("source").sum("taken").orderBy("source").collect()
    assert [r[1] for r in found] == taken
    assert mix.documents(docs).count() == sum(t // size for t, (_, size) in zip(taken, sources, strict=True))


def test_lattice_sums_over_all_segmentations():
    inside, final = dict(a=0.1, b=0.15, ab=0.1, ba=0.05), dict(a=0.2, b=0.1, ab=0.2, ba=0.1)
    lattice = likelihood.Lattice([p.encode() for p in inside], *(np.array([*x.values()]) for x in (inside, final)))
    total = lambda w: final.get(w, 0) + sum(inside.get(w[:k], 0) * total(w[k:]) for k in range(1, len(w)))
    words = ["a", "b", "ab", "abba", "bab", "aaababab"]
    assert np.exp(lattice.log_probabilities(pa.array(words))) == pytest.approx([total(w) for w in words])


@pytest.mark.parametrize("frequent", [3, 1 << 20])
def test_base_scores_and_independence_of_the_table_size(docs, rows, frequent):
    found = {r.doc_id: r for r in likelihood.score_documents(docs, F.col("doc_id") % 3 == 0, tokenizer_path(), frequent).collect()}
    tokens = {r[0]: [*WORD.findall((r[1] or "").lower()), None] for r in rows}
    counts = Counter(t for i, words in tokens.items() if i % 3 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert -np.inf < found[i].score < 0


def test_digests_are_independent_of_their_neighbours(docs, rows):
    ranks = np.array(digests.rarity_ranks(docs))
    texts = [r[1] or "" for r in rows]
    together = digests.digests(pa.array(texts), ranks)
    assert together == [digests.digests(pa.array([t]), ranks)[0] for t in texts]
    assert together[0] == together[45] and together[40] == ""
    assert digests.likeness(together[47], together[48]) > 0.8 > 0.2 > digests.likeness(together[47], together[49])


@pytest.mark.parametrize(("size", "longer"), [(30, 0), (60, 0), (60, 10), (120, 0), (250, 10)])
def test_digests_of_short_texts_stay_alike_after_an_edit(size, longer):
    rng = random.Random(size)
    text, other = ("".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(size + longer)) for _ in range(2))
    edited = text[: size * 2 // 3] + other[size * 2 // 3 :]
    one, changed, unlike = digests.digests(pa.array([text[:size], edited, other]), np.arange(digests.CLASSES + 1))
    assert digests.likeness(one, changed) > 0.4 > 0.2 > digests.likeness(one, unlike)


def test_block_max_search_is_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    rng, table = np.random.default_rng(0), np.zeros((400, 40))
    for row in table:
        terms = np.unique((40 * rng.random(rng.integers(0, 6)) ** 3).astype(int))
        row[terms] = rng.random(len(terms)) + 0.1
    table /= np.maximum(np.sqrt((table * table).sum(1, keepdims=True)), 1e-9)
    owners, terms = np.nonzero(table)
    index = toxicity.BlockMaxIndex(owners, terms, table[owners, terms], np.zeros(400, int), 40)
    assert 0 < len(index.matrix) < 40
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in table]
    for row, (places, found) in zip(table, index.nearest(vectors, 15), strict=True):
        near = table[index.order] @ row
        assert found == pytest.approx(np.sort(near[near > 0])[::-1][:15])
        assert found == pytest.approx(near[places])


def test_neighbours_of_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {i: some_text(rng, rng.randint(1, 80)) + " gloopface" * (i % 7 == 0) for i in range(300)} | {300: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    scorer = toxicity.fitted_scorer(docs, docs.selectExpr("doc_id", "int(doc_id % 7 = 0) toxic"))

    def counts(text: str) -> Counter:
        words = re.findall(r"[a-zé]+", text.lower())
        return Counter(t for w in words for t in [w, *(w[:n] + "*" for n in (5,) if len(w) >= n)])

    used = Counter(t for text in texts.values() for t in counts(text))
    toxic = Counter(t for i, text in texts.items() if i % 7 == 0 for t in counts(text))
    assert [t.strip() for t in scorer.terms.to_pylist()] == sorted(used)
    all_toxic = sum(i % 7 == 0 for i in texts)

    def weight(term: str) -> float:
        table = [(toxic[term], all_toxic), (used[term] - toxic[term], 301 - all_toxic)]
        ratio = 0.0
        for seen, all_ in table:
            for part, share in ((seen, used[term] / 301), (all_ - seen, 1 - used[term] / 301)):
                ratio += 2 * part * np.log(part / (all_ * share)) if part else 0
        return (np.log(302 / (used[term] + 1)) + 1) * (1 + 0.1 * ratio * (toxic[term] > used[term] * all_toxic / 301))

    weights = {t: weight(t) for t in used}
    vectors = {i: {t: (1 + np.log(n)) * weights[t] for t, n in counts(text).items()} for i, text in texts.items()}

    def cosine(a: dict, b: dict) -> float:
        lengths = [np.sqrt(sum(v * v for v in x.values())) for x in (a, b)]
        return sum(v * b.get(t, 0) for t, v in a.items()) / max(1e-9, lengths[0] * lengths[1])

    evidence = scorer.texts(pa.array([texts[i] for i in range(0, 301, 10)]))[1]
    for i, found in zip(range(0, 301, 10), evidence, strict=True):
        near = sorted((cosine(vectors[i], v) for v in vectors.values()), reverse=True)[:15]
        assert [cosine(vectors[i], vectors[j]) for j in found] == pytest.approx([n for n in near if n > 0], abs=1e-5)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    data = [(i, some_text(rng, 60) + " gloopface" * (i % 5 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in data] + [(None, 1)], "doc_id int, toxic int")
    docs = spark.createDataFrame([*data, (401, None)], "doc_id int, text string")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 == 2).collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == 401 and len(held_out) == 100
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in held_out)
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0), F.col("doc_id") % 4 == 2)
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_toxicity_knows_a_wide_vocabulary(spark):
    rng = random.Random(2)
    words = [f"q{a}{b}kzz" for a in "abcdefg" for b in "hijklmno"][:50]
    data = [(i, some_text(rng, 40) + (words[i // 8] if i < 400 else "")) for i in range(2000)]
    docs = spark.createDataFrame(data, "doc_id int, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 400) toxic")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 == 2).where("held_out").collect()
    assert len(found) == 500 and all(r.predicted == (r.doc_id < 400) for r in found)


def test_empty_tables_give_empty_results(nothing):
    results = [
        simhash.near_duplicate_documents(nothing), simhash.keep_one_of_each(nothing), packing.pack_documents(nothing, tokenizer_path()),
        repetition.keep_by_quality(nothing), lines.remove_repeated_lines(nothing), mixing.Mix(nothing).sizes(),
        mixing.mix_documents(nothing), likelihood.score_documents(nothing, F.lit(False), tokenizer_path()),
        toxicity.score_toxicity(nothing, nothing.selectExpr("doc_id", "rules toxic"), F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert len(digests.rarity_ranks(nothing)) == digests.CLASSES + 1


def test_pipeline_stages_keep_the_document_columns(spark, tables):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()


def test_targets_and_queue_order_equal_a_plain_mix(spark):
    rng = random.Random(8)
    data = [(i, "w " * rng.choice([0, 1, 5, 9, 40, 300]), rng.choice(["a", "b", "c", "d", None])) for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id int, text string, source string")
    sizes, names = Counter(), sorted({s for *_, s in data if s}) + [None]
    for _, text, source in data:
        sizes[source] += len(text.split())
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free = {}, set(names)
    while True:
        rest = sum(sizes.values()) - sum(targets[s] for s in names if s not in free)
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] >= 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        free -= full
    targets |= share
    turns = {r.doc_id: r.turn for r in mixing.Mix._items(docs, ["doc_id"]).select("doc.doc_id", "turn").collect()}
    found = {r.doc_id: r for r in mixing.Mix(docs).sizes().collect()}
    for source in names:
        own = sorted((turns[i], len(t.split()), i) for i, t, s in data if s == source and t)
        assert all(found[i].target == pytest.approx(targets[source]) for *_, i in own)
        # The queue's start is taken whole: documents in their random order, until one is too long.
        served, taken = 0, sum(found[i].taken for *_, i in own)
        for _, size, i in own:
            served += size
            if served > 0.9 * targets[source]:
                break
            assert found[i].taken >= size
        assert abs(taken - targets[source]) <= 0.02 * targets[source] + 5


def test_a_document_that_only_passages_reject(spark):
    words = [f"word{i}" for i in range(1000)]
    text = " ".join(words[:700] + words[:200] + words[700:])
    plain = " ".join(words)
    rules = {r.text: r.rules for r in repetition.quality_rules(spark.createDataFrame([(text,), (plain,)], "text string")).collect()}
    assert not rules[text].base_failed and not rules[text].kept and rules[plain].kept
