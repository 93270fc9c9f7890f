"""Arrow text columns as flat byte and word arrays.

The text operators look at whole documents, many at a time: a column's UTF-8
bytes lie end to end in one buffer, and numpy works on that buffer. A batch is
cut into runs of documents first, so memory follows the run size and the
longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and the ``n + 1`` offsets between them; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of word bytes, and the words before each text.

    ``is_word`` flags bytes; a word never crosses the ``offsets`` between texts.
    """
    follows = np.zeros(len(is_word) + 1, bool)
    follows[1:] = is_word
    follows[offsets] = False
    goes_on = np.zeros(len(is_word) + 1, bool)
    goes_on[:-1] = is_word
    goes_on[offsets] = False
    starts = np.flatnonzero(is_word & ~follows[:-1])
    ends = np.flatnonzero(is_word & ~goes_on[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2^64, to the powers 0 .. 2^bits."""
    size = (1 << bits) + 1
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    both = []
    for base in (_PRIME, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _PRIME)


class SpanHashes:
    """64-bit content hashes of any spans of one symbol sequence, equal for equal content."""

    def __init__(self, values: np.ndarray):
        forward, self._back = _powers(max(12, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * forward[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; never zero."""
    hashes = SpanHashes(BYTE_VALUES[data]).of(starts, ends)
    return np.where(hashes == 0, np.uint64(1), hashes)
