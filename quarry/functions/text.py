"""String column expressions.

All are JVM-side expressions inside whole-stage code generation.  Spark's
string functions count characters (code points), not bytes, and its trimming
functions strip only U+0020 spaces, never tabs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str, separator: str = " ") -> Column:
    """Split on each single separator, keeping empty pieces (doubled, leading, trailing)."""
    return F.split(_col(text), re.escape(separator), -1)


def replace_words(text: Column | str, targets: Sequence[str], replacement: str) -> Column:
    """Replace every occurrence of any target, also inside longer words (case-sensitive)."""
    pattern = "|".join(re.escape(t) for t in targets)
    return F.regexp_replace(_col(text), pattern, replacement)


def pad_both(text: Column | str, right_width: int, right_pad: str, left_width: int, left_pad: str) -> Column:
    """Right-pad (or cut) to ``right_width``, then left-pad (or cut) to ``left_width``."""
    return F.lpad(F.rpad(_col(text), right_width, right_pad), left_width, left_pad)


def space_run_word_count(text: Column | str) -> Column:
    """Words on a line split at runs of U+0020 spaces, counted the way Java's
    ``String.split(" +")`` counts them.

    Trailing empty pieces are dropped but a leading one (a line starting with a
    space) counts; an empty line counts 1 and a line of only spaces counts 0.
    Tabs and other whitespace are ordinary characters.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    pieces = F.size(F.split(trimmed, " +", -1))
    return (
        F.when(t == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(pieces)
        .cast("int")
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
