"""Vectorised word and n-gram hashing over Arrow text columns.

A chunk of texts is one UTF-8 byte buffer. Prefix sums of weighted bytes give
the 64-bit hash of any byte range in constant time, so the words and character
n-grams of many texts are hashed by a few numpy passes instead of a Python
loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that separate words: the space and the controls 0x09 to 0x0D.
SEPARATORS = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """One pseudo-random 64-bit value per byte; upper-case A-Z share those of a-z."""
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)


class Powers:
    """Powers of the hash base and of its inverse, extended when a longer buffer comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, ()  # tasks build their own

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            steps = np.ones(size, np.uint64)
            steps[1:] = _BASE
            self.up = np.cumprod(steps)
            steps[1:] = inverse
            self.down = np.cumprod(steps)
        return self.up, self.down


_POWERS = Powers()


class Chunk(NamedTuple):
    """Some consecutive texts of a column: their bytes and where each text begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def prefix_sums(self) -> np.ndarray:
        """``sums[j] - sums[i]`` times the inverse power ``i`` hashes the bytes from i to j."""
        up, _ = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def words(self, is_separator: np.ndarray = _IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the index of its first word (one more at the end).

        ``is_separator`` tells for each of the 256 bytes whether it separates words.
        """
        n = len(self.data)
        gap = np.ones(n + 1, bool)
        gap[:n] = is_separator[self.data]
        before = np.ones(n + 1, bool)
        before[1:] = gap[:n]
        edges = self.bounds[self.bounds < n]
        starts_here = before & ~gap
        starts_here[edges] |= ~gap[edges]
        ends_here = gap & ~before
        inner = self.bounds[self.bounds > 0]
        ends_here[inner] |= ~before[inner]
        starts = np.flatnonzero(starts_here)
        return starts, np.flatnonzero(ends_here), np.searchsorted(starts, self.bounds)


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``size`` bytes; a longer text is a chunk of its own. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A-Z count as a-z. A text with fewer words has one hash, of its whole
    sequence; a text without words, and a null, has none.
    """
    for chunk in chunks(texts):
        sums = chunk.prefix_sums()
        starts, ends, first_word = chunk.words()
        single = range_hashes(sums, starts, ends)
        runs = single.copy()
        for k in range(1, words):
            runs[:-k] = mix(runs[:-k] * _BASE + single[k:])
        for a, b in zip(first_word[:-1], first_word[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                whole = single[a : a + 1] + np.uint64(b - a)
                for k in range(a + 1, b):
                    whole = mix(whole * _BASE + single[k])
                yield whole
            else:
                yield single[:0]
