"""Words, word hashes and shingle sets of whole Arrow text columns, computed with NumPy.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D, so it can
be found in the UTF-8 bytes without decoding them.  Words and shingles are represented
by 64-bit hashes; within one document, or one pair of documents, two different ones
share a hash with a probability below 1e-9 even for a million words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ASCII_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                       np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the SplitMix64 generator)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"][:n], _powers["down"]


class Texts:
    """The UTF-8 bytes of some texts, one after the other, with where each one begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(ASCII_LOWER[self.data], self.offsets)

    def of(self, positions: np.ndarray) -> np.ndarray:
        """Which text each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; no run crosses into the next text."""
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        return starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        return self.runs(~IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Split a text column into runs of rows of about ``size`` bytes: first row, end row, texts.

    A null counts as an empty text; a text longer than ``size`` makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, Texts(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


def shingle_sets(texts: Texts, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words, A-Z lower-cased.

    A text of fewer words has its whole word sequence as its one shingle; one without
    words has none.
    """
    texts = texts.lowered()
    starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    bounds = np.searchsorted(starts, texts.offsets)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_STEP) + words[k:k + len(joined)]
    joined = mix(joined)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            found = np.sort(joined[a:b - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(3) + words[k:k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
