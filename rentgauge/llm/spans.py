"""Words, lines and other byte spans of whole text columns, found and hashed with numpy.

Texts stay in Arrow's UTF-8 buffers. ASCII white space and punctuation never occur inside a
multi-byte character, so spans cut at them hold whole characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240607).integers(1, 2**63, size=(2, 256), dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


@dataclass
class Block:
    """Consecutive texts: row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text have ``mask`` set."""
        total = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def runs(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of set bytes; runs end with their text and before ``cuts``."""
        begins = np.zeros(len(mask) + 1, dtype=bool)
        begins[self.bounds] = True
        if cuts is not None:
            begins[:-1] |= cuts
        starts = mask.copy()
        starts[1:] &= ~mask[:-1] | begins[1:-1]
        ends = mask.copy()
        ends[:-1] &= ~mask[1:] | begins[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~WHITE[self.data])


def blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column (null reads as empty) into blocks of whole texts of about ``max_bytes``."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Block(row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row])
        row = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 20)
        step = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers, _inverses


def hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of a sequence of 64-bit codes, equal for equal spans anywhere."""
    powers, inverses = _tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(block: Block, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """Hash of each byte span of a block; the two families are independent."""
    return hashes(_CODES[family][block.data], starts, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting is many times faster than ``np.unique`` here."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]
