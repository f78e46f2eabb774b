"""Words of whole columns of text at once, as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z in lower case unless the caller says otherwise.  Texts are taken in slices of a few megabytes, so
memory does not grow with a batch or with the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits parts words, for texts compared without punctuation.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: For texts whose words keep their case.
AS_WRITTEN = np.arange(256, dtype=np.uint8)

#: Odd multiplier of the word hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@dataclass
class Slice:
    """Words of some consecutive texts, or of one part of a very long text.

    ``text[start[i]:end[i]]`` is word ``i``, a word of row ``row[i]`` of the
    batch.  ``rows`` are the rows that the slice holds text of, in order;
    ``first`` and ``last`` tell whether it holds the beginning of its first
    row and the end of its last row.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: np.ndarray
    first: bool
    last: bool

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every slice and process."""
        with np.errstate(over="ignore"):
            up, down = _powers(len(self.text))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.text + np.uint64(1)) * up, dtype=np.uint64)])
            h = (total[self.end] - total[self.start]) * down[self.start]
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xD6E8FEB86659FD93)
            return h ^ (h >> np.uint64(32))


_tables: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _tables[:] = [
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, f, np.uint64))]) for f in (FACTOR, INVERSE)
        ]
    return _tables[0][:n], _tables[1][: n + 1]


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hashes of single words, as ``Slice.hashes`` gives them."""
    texts = pa.array(words, pa.binary())
    found = np.zeros(len(words), np.uint64)
    for part in slices(texts):
        found[part.row] = part.hashes()
    return found


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def whole_texts(
    texts: pa.Array, parting: np.ndarray, letters: np.ndarray = LOWER
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, hash and line of the words of some whole texts at a time; lines count on from text to text."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lines = 0
    for part in slices(texts, parting=parting, letters=letters):
        line = lines + np.cumsum(part.text == 10)
        held.append((part.row, part.hashes(), line[part.start] if len(line) else part.row))
        lines = int(line[-1]) if len(line) else lines
        if part.last:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held = []


def slices(
    texts: pa.Array, limit: int = SLICE_BYTES, parting: np.ndarray = WHITE, letters: np.ndarray = LOWER
) -> Iterator[Slice]:
    """Cut a column into slices of about ``limit`` bytes; a longer text is cut between words."""
    if not len(texts):
        return
    at, data = buffers(texts)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        if at[until] - at[row] <= limit:
            yield _slice(data, at[row : until + 1], np.arange(row, until), True, True, parting, letters)
        else:
            low, high = int(at[row]), int(at[row + 1])
            while high > low and WHITE[data[high - 1]]:  # so that every part holds a word
                ahead = ~WHITE[data[max(low, high - limit) : high]]
                high = max(low, high - limit) + (int(np.flatnonzero(ahead)[-1]) + 1 if ahead.any() else 0)
            if low == high:
                yield _slice(data, np.array([low, low]), np.array([row]), True, True, parting, letters)
            while low < high:
                cut = min(low + limit, high)
                while cut < high:  # on to the next white space
                    gaps = np.flatnonzero(WHITE[data[cut : min(cut + limit, high)]])
                    cut = cut + int(gaps[0]) if len(gaps) else min(cut + limit, high)
                    if len(gaps):
                        break
                yield _slice(data, np.array([low, cut]), np.array([row]), bool(low == at[row]), cut == high, parting, letters)
                low = cut
        row = until


def _slice(
    data: np.ndarray, at: np.ndarray, rows: np.ndarray, first: bool, last: bool, parting: np.ndarray, letters: np.ndarray
) -> Slice:
    text = letters[data[at[0] : at[-1]]]
    at = at - at[0]
    inside = ~parting[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < at[1:]]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(begins)
    row = rows[np.searchsorted(at, start, "right") - 1] if len(start) else np.zeros(0, np.int64)
    return Slice(text, start, np.flatnonzero(ends) + 1, row, rows, first, last)
