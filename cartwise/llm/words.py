"""Whole texts as numpy arrays: word boundaries and hashes of any run of bytes or words.

A word is a run of bytes other than space and the control characters 9 to 13,
which never occur inside a multi-byte UTF-8 character.  Runs are hashed with
one polynomial over a whole chunk of texts: prefix sums give the hash of any
range in constant time, so no step loops over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("base", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("base", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["base"], _powers["inverse"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class RangeHash:
    """Hashes of ranges ``[start, end)`` of a sequence, equal for equal contents wherever they stand."""

    def __init__(self, values: np.ndarray):
        base, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * base[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """Words of consecutive texts; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    byte_hash: RangeHash

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        first = np.flatnonzero(np.arange(len(self.starts)) + length <= text_end)
        return first, RangeHash(self.hashes)(first, first + length)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    byte_hash = RangeHash(data)
    return Words(data, starts, ends, byte_hash(starts, ends), np.searchsorted(starts, offsets), byte_hash)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of whole texts: first row, end row, bytes and text offsets.

    A null text counts as empty.  A chunk exceeds ``chunk_bytes`` only when a
    single text does.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def binary_column(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary())


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row ``i`` holds the next ``lengths[i]`` values."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values, kind))
