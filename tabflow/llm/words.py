"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return; A-Z are lower-cased first. Texts are read as UTF-8
bytes, which never hold those bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of BASE and of its inverse, extended as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(n, BASE, dtype=np.uint64)
            inverse = np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
            factors[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(factors), np.cumprod(inverse)
        return self.up, self.down


_powers = _Powers()


@dataclass(frozen=True)
class Block:
    """Some consecutive texts. The words of text i are bounds[i] to bounds[i + 1];
    each has a hash and lies at data[start:end]. Text i is data[texts[i]:texts[i + 1]].
    sums[k] is the hash sum of the first k bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    texts: np.ndarray
    sums: np.ndarray

    def hash_slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], equal to the hashes of words with those bytes."""
        _, down = _powers.upto(len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def blocks(column: pa.Array, separators: np.ndarray = _IS_SPACE, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Hash the words of every text, about `size` bytes of text at a time.

    `separators` tells of each byte whether it stands between words.
    """
    if len(column) == 0:
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], separators)
        first = last


def _block(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Block:
    n = len(raw)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Block(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), raw, offsets, np.zeros(1, np.uint64))
    inside = ~separators[raw]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _powers.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Block(hashes, starts, ends, np.searchsorted(starts, offsets), raw, offsets, sums)
