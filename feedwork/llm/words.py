"""Words of whole texts as 64-bit hashes, many texts at a time.

The hashes come from running sums over the texts' bytes, so no Python code
runs for a single word. Two different words share a hash about once in 2^64
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


BASE = 0x5851F42D4C957F2D
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSE = powers(BASE, SLICE_BYTES), powers(pow(BASE, -1, 2**64), SLICE_BYTES)


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers up to ``n``; those for the usual slices are kept."""
    if n <= SLICE_BYTES:
        return POWERS[:n], INVERSE[:n]
    return powers(BASE, n), powers(pow(BASE, -1, 2**64), n)


def separators(codes: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


SPACES = separators(WHITE_SPACE)


@dataclass
class Words:
    """The words of the rows ``first`` to ``last`` (exclusive) of a column.

    ``rows[i]`` to ``rows[i + 1]`` are the words of row ``first + i``. If
    asked for, ``begins`` holds the hashes of the words' first letters.
    """

    first: int
    last: int
    hashes: np.ndarray
    rows: np.ndarray
    begins: np.ndarray | None = None


def word_slices(texts: pa.Array, between: np.ndarray = SPACES, letters: int = 0) -> Iterator[Words]:
    """The hashed words of a string column, A-Z lower-cased, in slices of
    about a megabyte; a longer text is a slice by itself. Null texts have no
    words. ``between`` marks the bytes that separate words; ``letters`` asks for
    hashes of so many first letters too."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    codes = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield hashed(codes[ends[first] : ends[last]], ends[first : last + 1] - ends[first], first, last, between, letters)
        first = last


def hashed(codes: np.ndarray, rows: np.ndarray, first: int, last: int, between: np.ndarray, letters: int) -> Words:
    if not len(codes):
        return Words(first, last, np.zeros(0, np.uint64), np.zeros(len(rows), np.int64), np.zeros(0, np.uint64))
    inside = np.zeros(len(codes) + 2, bool)
    np.logical_not(between[codes], out=inside[1:-1])
    breaks = np.zeros(len(codes) + 1, bool)
    breaks[rows] = True
    starts = np.flatnonzero(inside[1:] & (breaks | ~inside[:-1]))
    stops = np.flatnonzero(inside[:-1] & (breaks | ~inside[1:]))
    up, down = powers_to(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_CODES[codes] * up, out=sums[1:])
    found = Words(first, last, mix((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, rows))
    if letters:
        characters = np.append(np.flatnonzero(codes & 0xC0 != 0x80), [len(codes)] * letters)
        ends = np.minimum(stops, characters[np.searchsorted(characters, starts) + letters])
        found.begins = mix((sums[ends] - sums[starts]) * down[starts])
    return found


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` words in a row, by the place of the first."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + len(total)]
    return mix(total)
