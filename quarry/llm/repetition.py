"""Quality rules: word counts and repeated passages found with suffix arrays.

The suffixes of every document's word sequence are sorted by prefix doubling, many
documents at a time.  Longest common prefixes of neighbouring suffixes delimit the maximal
repeated substrings; the union of their spans says how much of the document repeats, and the
longest prefix how long a single repeat gets.

Null texts count as empty.  Empty and very short documents fail the word minimum.  Repeated
rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import SPACE, blocks, split_words, text_bytes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

MIN_REPEAT = 16
#: Shorter repeats count from 2**SHORT words on, but without their first occurrence, so that one repeated line does little.
SHORT = 3
MAX_COVERED = 0.3
MAX_LONGEST = 100


def sorted_suffixes(codes: np.ndarray, owners: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of many word sequences at once, each sequence's suffixes apart.

    ends[i] is where the sequence of position i ends.  Also returns, for k = 0, 1, ..., ranks
    that are equal exactly where the next 2**k words are.
    """
    n = len(codes)
    key = owners * (int(codes.max(initial=0)) + 1) + codes
    suffixes = np.argsort(key, kind="stable")
    slots, moved, step = np.arange(n), suffixes, 1
    key, rank = key[suffixes], np.zeros(n, np.int32)
    levels: list[np.ndarray] = []
    while len(slots):
        first = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[moved] = np.maximum.accumulate(np.where(first, slots, 0))
        levels.append(rank)
        tied = ~(first & np.r_[first[1:], True])
        slots, at = slots[tied], moved[tied]
        ahead = at + step
        following = np.where(ahead < ends[at], rank[np.minimum(ahead, n - 1)], -1)
        key = rank[at].astype(np.int64) * (n + 1) + following + 1
        order = np.argsort(key, kind="stable")
        key, moved = key[order], at[order]
        suffixes[slots] = moved
        step *= 2
    return suffixes, levels


def longest_repeats(codes: np.ndarray, owners: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, how many words from there on also stand elsewhere in its sequence.

    Also returns whether the next 2**SHORT words stand earlier in it.
    """
    longest, again = np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    suffixes, levels = sorted_suffixes(codes, owners, ends)
    if len(levels) < 2:
        return longest, again
    if len(levels) > SHORT:
        places, first = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        first[levels[SHORT][::-1]] = places[::-1]
        again = first[levels[SHORT]] < places
    one, other = suffixes[:-1], suffixes[1:]
    alike = levels[1][one] == levels[1][other]
    one, other = one[alike], other[alike]
    common = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = one + common, other + common
        inside = np.maximum(a, b) < ends[one]
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        common += (inside & (levels[k][a] == levels[k][b])).astype(np.int64) << k
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, other, common)
    return longest, again


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in at least one of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    owners, flat = pc.list_parent_indices(lines), lines.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    owners, flat = owners.filter(filled).to_numpy(), flat.filter(filled)
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    distinct = np.unique(owners * (len(flat) + 1) + codes) // (len(flat) + 1)
    return np.bincount(owners, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measures(texts: pa.Array, min_repeat: int) -> dict[str, np.ndarray]:
    """Counts for each text; repeats of fewer than min_repeat words don't count as passages.

    n_copied_words counts the words in passages and in later occurrences of shorter repeats.
    """
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    codes, _ = words.coded()
    counts = np.diff(words.bounds)
    ends = np.repeat(words.bounds[1:], counts)
    repeats, again = longest_repeats(codes.astype(np.int64), words.owners(), ends)
    windows, passages = np.flatnonzero(repeats >= WINDOW), np.flatnonzero(repeats >= min_repeat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.owners()[passages], repeats[passages])
    n, copies = len(codes), np.flatnonzero(again)
    in_passages = covered(passages, repeats[passages], n)
    return {
        "n_words": counts,
        "word_chars": _sums(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(SYMBOLS[data], offsets),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _sums(covered(windows, np.full(len(windows), WINDOW), n), words.bounds),
        "n_passage_words": _sums(in_passages, words.bounds),
        "longest_repeat": longest,
        "n_copied_words": _sums(in_passages | covered(copies, np.full(len(copies), 2**SHORT), n), words.bounds),
    }


MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat", "n_copied_words",
]


def quality_rules(
    docs: DataFrame,
    min_repeat: int = MIN_REPEAT,
    max_covered: float = MAX_COVERED,
    max_longest: int = MAX_LONGEST,
) -> DataFrame:
    """Add the struct column `rules` to documents: the counts, base_failed and kept.

    base_failed marks fewer than 50 words, or over half of the words in repeated three-word
    windows.  Of the others, a document is kept if repeats of min_repeat words or more, and the
    later occurrences of shorter ones, cover at most max_covered of its words and none is longer
    than max_longest words.
    """

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in MEASURES)}>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measures(block, min_repeat) for block in blocks(texts)] or [dict.fromkeys(MEASURES, np.zeros(0, np.int64))]
        columns = [pa.array(np.concatenate([part[name] for part in parts]).astype(np.int64)) for name in MEASURES]
        return pa.StructArray.from_arrays(columns, MEASURES)

    count = lambda name: F.col(f"rules.{name}")
    failed = (count("n_words") < MIN_WORDS) | (count("n_repeat_words") > MAX_REPEAT_SHARE * count("n_words"))
    fine = (count("n_copied_words") <= max_covered * count("n_words")) & (count("longest_repeat") <= max_longest)
    return docs.withColumn("rules", measured("text")).withColumn(
        "rules", F.col("rules").withField("base_failed", failed).withField("kept", ~failed & fine)
    )


def keep_by_quality(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns only."""
    return quality_rules(docs.select("text", F.struct("*").alias("row"))).where("rules.kept").select("row.*")
