"""Words, hashes and shingles of whole batches of texts, computed with numpy.

A word is a run of bytes other than ASCII white space. Every function works on
all texts of an Arrow batch at once, so a task spends its time in vector code
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_SEED = 0x5EED

#: Texts are worked on in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 4_000_000
#: Words are hashed in parts of about this many bytes, as each byte takes some 40 more while that is done.
HASH_BYTES = 125_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits (splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _constants(n: int, salt: int) -> np.ndarray:
    """n odd 64-bit constants, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(_SEED + salt)) | np.uint64(1)


_BYTE = _constants(256, 1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_PLACE = _constants(256, 2)


def _places(n: int) -> np.ndarray:
    global _PLACE
    if len(_PLACE) < n:
        _PLACE = _constants(max(n, 2 * len(_PLACE)), 2)
    return _PLACE


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``start`` and ``end`` are byte offsets into ``data``; ``first`` holds, per
    text, the number of words before it, with the total at its end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, *, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` ignores the case of A-Z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = self.end - self.start
        if len(size) > 1 and size.sum() > HASH_BYTES:
            half = len(size) // 2
            return np.concatenate([Words(self.data, self.start[part], self.end[part], self.first).hashes(lower=lower)
                                   for part in (slice(half), slice(half, None))])
        begin = np.concatenate(([0], np.cumsum(size)[:-1]))
        place = np.arange(int(size.sum()), dtype=np.int64) - np.repeat(begin, size)
        letters = self.data[place + np.repeat(self.start, size)]
        value = (_LOWER_BYTE if lower else _BYTE)[letters]
        value *= _places(int(size.max()))[place]
        return mix(np.add.reduceat(value, begin) + size.astype(np.uint64))


    def trimmed(self) -> Words:
        """The same words without ASCII punctuation at their ends; a word of punctuation keeps one sign."""
        start, end = self.start.copy(), self.end.copy()
        while (more := _PUNCTUATION[self.data[end - 1]] & (end - start > 1)).any():
            end -= more
        while (more := _PUNCTUATION[self.data[start]] & (end - start > 1)).any():
            start += more
        return Words(self.data, start, end, self.first)


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts: (first row, end row, bytes, text offsets).

    A null text has no bytes. A text longer than a run makes a run of its own.
    """
    array = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    n = len(array)
    if not n:
        return
    at = np.frombuffer(offsets, np.int64, n + 1, array.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + run_bytes, "right")) - 1)
        yield row, stop, raw[at[row]:at[stop]], at[row:stop + 1] - at[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds the words of each text; no word reaches over the end of its text."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = word.copy()
    start[1:] &= ~word[:-1] | edge[1:-1]
    end = word
    end[:-1] &= ~np.concatenate((word[1:], [False]))[:-1] | edge[1:-1]
    begins = np.flatnonzero(start)
    return Words(data, begins, np.flatnonzero(end) + 1, np.searchsorted(begins, offsets))


def shingle_sets(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    count = np.diff(words.first)
    weight = _constants(size, 3)
    total = len(hashes)
    rolled = np.zeros(total, np.uint64)
    for j in range(size):
        rolled[:total - j] += hashes[j:] * weight[j]
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    out = np.empty(int(first[-1]), np.uint64)
    place = np.arange(len(out)) - np.repeat(first[:-1], made) + np.repeat(words.first[:-1], made)
    out[:] = mix(rolled[place])
    for text in np.flatnonzero((count > 0) & (count < size)):
        a, b = words.first[text], words.first[text + 1]
        out[first[text]] = mix(np.array([(hashes[a:b] * weight[:b - a]).sum() + np.uint64(b - a)], np.uint64))[0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[first[:-1][made > 0]] = True
    return out[fresh], np.concatenate(([0], np.cumsum(fresh)))[first]
