"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased.  Texts stay UTF-8 bytes: no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BLOCK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= space[:-1]
    closes[:-1] |= space[1:]
    starts, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of byte * base**position.

    Works through blocks of about a megabyte, so memory does not depend on how
    long a text is.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        base = starts[first]
        block = data[base : ends[last - 1]].astype(np.uint64)
        block += np.uint64(32) * ((block >= 65) & (block <= 90)) + np.uint64(1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * _power("up", _BASE, len(block)), out=sums[1:])
        begin = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[begin]) * _power("down", inverse, len(block))[begin]
        first = last
    return mix(out)


def word_rows(texts: pa.Array, rows: int = 128) -> Iterator[np.ndarray]:
    """The word hashes of each row, in text order, computed for ``rows`` rows at a time."""
    for first in range(0, len(texts), rows):
        data, offsets = text_bytes(texts.slice(first, rows))
        starts, ends, before = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        for row in range(len(offsets) - 1):
            yield words[before[row] : before[row + 1]]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words is one shingle, its whole word sequence; a text
    without words (or null) gives an empty set.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for own in word_rows(texts):
        if len(own) >= width:
            n = len(own) - width + 1
            joined = own[:n] * factors[0]
            for i in range(1, width):
                joined += own[i : i + n] * factors[i]
            joined = np.sort(mix(joined))
            yield joined[np.concatenate(([True], joined[1:] != joined[:-1]))]
        elif len(own):
            yield mix((own * factors[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))
        else:
            yield own
