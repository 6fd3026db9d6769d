"""Numbering the words of many texts at once, with array operations on their bytes.

Words are runs of bytes other than white space (space and tab to carriage
return), with A-Z in lower case. A word's number is a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are taken together up to so many bytes; a longer one is taken alone.
TOGETHER = 1 << 20

_random = np.random.default_rng(20)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[SPACE] = 0
_BASE = int(_random.integers(1, 2**62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_ids(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a column of texts, in groups of rows.

    Yields (first row, word numbers of the group, bounds, last bytes); row i of
    the group has the words between bounds[i] and bounds[i + 1]. NULL texts
    have no words.
    """
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOGETHER, "right")) - 1)
        part = data[offsets[row] : offsets[last]]
        cuts = offsets[row : last + 1] - offsets[row]
        inner = cuts[:-1][cuts[:-1] < len(part)]
        filled = ~SPACE[part]
        begins, ends = filled.copy(), filled.copy()
        begins[1:] &= ~filled[:-1]
        begins[inner] = filled[inner]
        ends[:-1] &= ~filled[1:]
        ends[inner[inner > 0] - 1] = filled[inner[inner > 0] - 1]
        starts = np.flatnonzero(begins)
        ids = np.zeros(0, np.uint64)
        if len(starts):
            size = max(TOGETHER, 1 << int(len(part) - 1).bit_length())
            values = _CODES[part] * _powers(_BASE, size)[: len(part)]
            ids = mixed(np.add.reduceat(values, starts) * _powers(_INVERSE, size)[starts])
        yield row, ids, np.searchsorted(starts, cuts), part[ends]
        row = last
