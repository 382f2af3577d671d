"""Words of whole texts as arrays, for counting and hashing runs of words.

A word is a run of characters other than space and the control characters tab to
carriage return. All work is on the UTF-8 bytes of a slice of rows, so a task's
memory does not depend on the batch size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: ASCII white space: space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Text bytes handled at once.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's bounds in them (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(texts: pa.Array, target: int = SLICE_BYTES):
    """Row ranges of about ``target`` bytes of text each; a longer text is alone."""
    if not len(texts):
        return
    _, bounds = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + target, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of some rows: ``starts`` and ``ends`` in ``data``, where exactly
    one space follows each word, and ``bounds``, each row's range of words."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, rows = text_buffer(texts)
        space = SPACE[data]
        first = ~space  # of a word's first byte
        first[1:] &= space[:-1]
        at_row = rows[:-1][np.diff(rows) > 0]
        first[at_row] = ~space[at_row]
        last = ~space
        last[:-1] &= space[1:]
        last[(at_row - 1)[at_row > 0]] = ~space[(at_row - 1)[at_row > 0]]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(starts, rows)
        lengths = ends - starts
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.data = np.full(int(self.ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
        kept = np.ones(len(self.data), dtype=bool)
        kept[self.ends] = False
        self.data[kept] = data[~space]
        if lower:
            self.data[(self.data >= 0x41) & (self.data <= 0x5A)] |= 0x20
        self._sums = None

    def __len__(self) -> int:
        return len(self.starts)

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the runs from word ``first`` to word ``last``, taken
        from running sums, so a run of any length costs the same."""
        if self._sums is None:
            powers = np.full(len(self.data) + 1, _BASE, dtype=np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
            self._back = np.full(len(self.data) + 1, _INVERSE, dtype=np.uint64)
            self._back[0] = 1
            np.multiply.accumulate(self._back, out=self._back)
            self._back = self._back[self.starts]
        return mixed((self._sums[self.ends[last]] - self._sums[self.starts[first]]) * self._back[first])

    def windows(self, width: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words within a row, and each row's range
        of them. A row with fewer words has none, or, if ``whole_if_shorter``, one
        run of all its words."""
        counts = np.diff(self.bounds)
        number = np.maximum(counts - width + 1, 0)
        if whole_if_shorter:
            number = np.where((counts > 0) & (counts < width), 1, number)
        bounds = np.concatenate([[0], np.cumsum(number)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], number)
        last = np.minimum(first + width, np.repeat(self.bounds[1:], number)) - 1
        return self.hashes(first, last), bounds
