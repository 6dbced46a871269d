"""Words and word hashes of whole Arrow text columns, without a Python loop per word.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Texts are handled in slices of bounded size, so memory
follows the slice and not the Arrow batch; one text longer than a slice is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# letters and digits of ASCII, and every byte of other characters
IS_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any spans of a sequence, each in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(BASE, len(codes))[: len(codes)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the items ``start:end`` for each pair of positions."""
        return mix((self.sums[end] - self.sums[start]) * _power(BASE_INVERSE, len(self.sums))[start])


class Words:
    """The words of some consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i`` of the slice; word
    ``w`` is ``data[start[w]:end[w]]``; ``row`` is the slice's first row in
    the column.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, row: int, alphabet: np.ndarray = IS_WORD) -> None:
        self.data, self.bounds, self.row = data, bounds, row
        inside = alphabet[data]
        begin, last = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begin[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begin), np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.start, bounds)

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self) -> np.ndarray:
        return Spans(BYTE_CODES[self.data]).hash(self.start, self.end)

    def spaced(self, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The (kept) words with one space after each, and where each word starts, plus the end."""
        start, end = (self.start, self.end) if kept is None else (self.start[kept], self.end[kept])
        at = np.concatenate([[0], np.cumsum(end - start + 1)])
        source = np.repeat(start - at[:-1], end - start + 1) + np.arange(at[-1])
        text = self.data[np.minimum(source, max(0, len(self.data) - 1))]
        text[at[1:] - 1] = 0x20
        return text, at

    def texts_of_words(self) -> np.ndarray:
        """For each word, the text of the slice it belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES, texts: int = 1 << 30) -> Iterator[Words]:
    """The words of a text column, in slices of at most so many bytes and texts; a null text counts as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.fill_null("").cast(pa.large_string())
        n = len(chunk)
        if not n:
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + n + 1]
        data = chunk.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        a = 0
        while a < n:
            b = min(a + texts, max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1))
            yield Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], row + a)
            a = b
        row += n


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (they may cross texts)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k : k + n]
    return mix(total)
