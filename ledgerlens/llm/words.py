"""Vectorised word handling inside Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ``WordHasher`` turns the texts of a batch into 64-bit
word hashes with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed at once. The arrays for it take about 50 times as much, and small ones stay in the processor's cache.
SEGMENT_BYTES = 1 << 18


def _table(text: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


LETTER = _table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARK = _table(b"!#$%&()*+,-./:;=?@[]^_`{}~")
#: Second bytes of the Latin letters that UTF-8 writes with a first byte of C3.
LATIN_TAIL = _table(bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7}))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(rows: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of whole rows whose texts have about ``size`` bytes, or one longer text."""
    _, at = text_bytes(rows.column(text))
    row = 0
    while row < rows.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield rows.slice(row, end - row)
        row = end


class WordHasher:
    """Hashes words by a polynomial over their bytes, modulo 2**64, then mixes.

    Build it inside the task: its power tables grow with the longest text. ``between``
    lists the bytes that part words. With
    ``split_marks``, sentence marks after a Latin letter begin a word of their own.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, lower: bool = True, split_marks: bool = False, between: bytes = b" \t\n\x0b\f\r"):
        self.split_marks = split_marks
        values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        if lower:
            values[65:91] = values[97:123]
        self.values = values
        self.space = _table(between)
        self.power = self.inverse = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.power):
            size = max(size, SEGMENT_BYTES)
            for name, base in (("power", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def segments(self, column: pa.Array) -> Iterator[tuple]:
        """Yields (first row, end row, word hashes, words before each row, first and end byte of each word).

        A segment holds whole texts of about SEGMENT_BYTES in total, or one longer text.
        """
        data, at = text_bytes(column)
        row = 0
        while row < len(at) - 1:
            end = max(row + 1, int(np.searchsorted(at, at[row] + SEGMENT_BYTES, "right")) - 1)
            yield row, end, *self.hashes(data[at[row]:at[end]], at[row:end + 1] - at[row])
            row = end

    def hashes(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, words before each text, and first and end byte of each word."""
        self._grow(len(data))
        inside = ~self.space[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = at[:-1] < at[1:]
        first[at[:-1][full]] = inside[at[:-1][full]]
        last[at[1:][full] - 1] = inside[at[1:][full] - 1]
        if self.split_marks and len(data) > 1:
            border = MARK[data[1:]] & LETTER[data[:-1]]
            border[1:] |= MARK[data[2:]] & (data[:-2] == 0xC3) & LATIN_TAIL[data[1:-1]]
            border &= inside[1:]
            first[1:] |= border
            last[:-1] |= border
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.power[:len(data)], out=total[1:])
        hashed = mix((total[stop] - total[start]) * self.inverse[start])
        return hashed, np.searchsorted(start, at), start, stop
