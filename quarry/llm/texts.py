"""Vectorised access to the words of Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything here works on the UTF-8 bytes of many texts at
once, so the cost per byte is a few array operations and no Python loop runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 1 << 19


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_kept: dict[tuple, Any] = {}


def kept(make: Callable[..., T], *args: Any) -> T:
    """make(*args), made once and kept by this Python worker until a stage without use for it runs."""
    if (make, *args) not in _kept:
        _kept.clear()
        _kept[make, *args] = make(*args)
    return _kept[make, *args]


def give_back_memory() -> None:
    """Return freed memory to the system, as other tasks share the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, keep: bool = False) -> Iterator[pa.Array]:
    """Cut a text column into runs of about `size` bytes; nulls become empty texts.

    A text is never cut, so one longer than `size` makes a run of its own.  Unless `keep` is set,
    the worker lets go of what kept() made for an earlier stage.
    """
    if not keep:
        _kept.clear()
    texts = texts.fill_null("")
    ends = text_bytes(texts)[1][1:] if len(texts) else []
    start = 0
    while start < len(texts):
        begun = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begun + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop
    give_back_memory()


@dataclass
class Words:
    """Words of several texts: word i is data[at[i] : at[i + 1] - 1], followed by one space.

    Text t has the words bounds[t] to bounds[t + 1].
    """

    data: np.ndarray
    at: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1

    def strings(self) -> pa.Array:
        """Every word with its closing space, as an Arrow column."""
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(self.at.astype(np.int32)), pa.py_buffer(self.data)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """A number for every word, equal for equal words, and the distinct words by number."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary

    def owners(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(
    texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACE
) -> Words:
    """Find the words of texts without nulls; `lower` folds A-Z only."""
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, "", " "))
    apart = separators[data]
    inside = ~apart
    first = inside.copy()
    first[1:] &= apart[:-1]
    closing = apart.copy()
    if len(closing):
        closing[0] = False
    closing[1:] &= inside[:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(closing)
    at = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts + 1, out=at[1:])
    kept = data[inside | closing]
    kept[at[1:] - 1] = 32
    return Words(LOWER[kept] if lower else kept, at, np.searchsorted(starts, offsets))
