"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of the bytes of a word class. Both classes used here treat every byte
of a multi-byte character alike, so UTF-8 bytes can be split without decoding. Each
word gets a 64-bit hash of its bytes, with ASCII letters folded to lower case; all
words of a block of rows are hashed in a few NumPy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are hashed in blocks of about this many bytes, which keeps temporary arrays in the CPU cache.
BLOCK_BYTES = 1 << 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE = [np.uint64(x) for x in np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * 2 + 1]


def _byte_class(excluded: bytes) -> np.ndarray:
    member = np.ones(256, dtype=bool)
    member[list(excluded)] = False
    return member


#: Anything but ASCII white space: ``[^\x20\x09-\x0D]+``.
NON_SPACE = _byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: ASCII letters and digits and every non-ASCII character.
LETTERS_DIGITS = _byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: ASCII letters and every non-ASCII character.
LETTERS = _byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))

_fold = np.arange(256)
_fold[65:91] += 32
#: Bytes with A-Z in lower case.
LOWER = _fold.astype(np.uint8)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_fold]
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, grown to ``n`` entries when needed."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * BLOCK_BYTES)
        step = np.full(size, _MULTIPLIER)
        back = np.full(size, _INVERSE)
        step[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(step), np.multiply.accumulate(back)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Consecutive rows of a column: their bytes and each row's byte range."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column (null counts as empty) into blocks of whole rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Block(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """Words of a block in order: byte ranges, hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def runs(block: Block, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of a byte class; no run crosses a row's end."""
    inside = member[block.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(block: Block, member: np.ndarray) -> Words:
    """Find and hash the words of every row; no word crosses a row's end.

    A row far longer than a block is hashed in pieces that end between words, so the
    temporary arrays stay small; only one entry per word is kept.
    """
    starts, ends = runs(block, member)
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + 4 * BLOCK_BYTES, side="right")))
        lo, hi = starts[i], ends[j - 1]
        hashes[i:j] = _hash_piece(block.data[lo:hi], starts[i:j] - lo, ends[i:j] - lo)
        i = j
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of word hashes, depending on order and length."""
    total = np.full(parts[0].shape, np.uint64(len(parts)))
    for factor, part in zip(_SHINGLE, parts, strict=False):
        total = total + part * factor
    return mix(total)


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside a row, and each row's range of them.

    A row of fewer than ``k`` words, but not none, has one shingle: all its words.
    """
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    per_row = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(per_row)))
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    n = len(h) - k + 1
    if n > 0:
        runs = combine([h[j:j + n] for j in range(k)])
        row_end = np.repeat(bounds[1:], counts)[:n]
        keep = np.arange(n) + k <= row_end
        long_rows = np.repeat(counts >= k, per_row)
        out[long_rows] = runs[keep]
    for m in range(1, k):
        rows = np.flatnonzero(counts == m)
        if len(rows):
            out[out_bounds[rows]] = combine([h[bounds[rows] + j] for j in range(m)])
    return out, out_bounds
