"""Vectorised words, hashes and lengths of whole text batches.

Texts arrive in Python tasks as Arrow columns.  These helpers work on the UTF-8
bytes of many texts at once, so that no task loops over single words.  A word
is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` count as ``a-z``.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes of text handled at once; the working arrays take about forty times as much.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection: unequal values stay unequal)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of 64-bit values."""
    return mix(left * np.uint64(_BASE) + right + np.uint64(0x632BE59BD9B4E019))


_LOWER_CODE = mix(_LOWER + np.uint64(1)) | np.uint64(1)
_EXACT_CODE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``, kept and doubled as needed."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < size:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:size]


class RangeHasher:
    """Hashes of any ranges of one buffer, each in constant time.

    Sums of byte codes times powers of an odd base, modulo 2**64: the hash of a
    range does not depend on where it lies.  With ``coded``, ``data`` holds 64-bit
    codes instead of bytes.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False, coded: bool = False):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        codes = data if coded else (_LOWER_CODE if fold_case else _EXACT_CODE)[data]
        np.cumsum(codes * _power_table(_BASE, len(data)), out=self._sums[1:])
        self._back = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` text bytes; a longer text stands alone."""
    texts = batch.column(column)
    _, at = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of code points of each text."""
    leads = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return np.diff(leads[at])


def word_ranges(data: np.ndarray, at: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the first word of each text (one more entry: the count).

    ``between`` tells for each byte value whether it separates words.
    """
    solid = np.zeros(len(data) + 1, dtype=bool)
    solid[:-1] = ~between[data]
    begins, ends = solid[:-1].copy(), solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    ends[:-1] &= ~solid[1:-1]
    inner = at[(at > 0) & (at < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, at)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and the first word of each text (one more entry: the count)."""
    begins, ends, first = word_ranges(data, at)
    return RangeHasher(data, fold_case=True)(begins, ends), first
