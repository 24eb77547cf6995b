"""Words and word n-grams of whole texts as 64-bit hashes, by numpy on Arrow columns.

Hashes depend on the text alone, so they agree between machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is hashed alone, in pieces of this size.
BLOCK_BYTES = 1 << 19

_random = np.random.default_rng(20240630)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ORDER = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Alphabet:
    """Which bytes of UTF-8 text belong to words; A-Z count as a-z if ``lower``."""

    def __init__(self, separators: bytes, lower: bool = True):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        if lower:
            self.values[65:91] = self.values[97:123]
        self.values[~self.inside] = 0


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of consecutive rows: ``row`` (from 0 in the block), ``hash``; ``first`` is where each row's words begin."""

    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def _hash_words(data: np.ndarray, edges: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; no word spans one of ``edges``."""
    inside = alphabet.inside[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[edges[edges < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    spans = np.diff(starts, append=len(data))
    powers = np.multiply.accumulate(np.full(int(spans.max()), _STEP))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    return starts, mix(np.add.reduceat(alphabet.values[data[starts[0] :]] * powers[place], starts - starts[0]))


def word_blocks(texts: pa.Array, alphabet: Alphabet) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, end row, words) for blocks of rows that together cover ``texts``; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, row + 60_000)
        edges = offsets[row : end + 1] - offsets[row]
        block = data[offsets[row] : offsets[end]]
        at, starts, hashes = 0, [], []
        while at < len(block):
            stop = min(len(block), at + 2 * BLOCK_BYTES)
            while stop < len(block) and alphabet.inside[block[stop - 1]]:  # a piece ends where no word goes on
                stop += 1
            s, h = _hash_words(block[at:stop], edges[(edges >= at) & (edges < stop)] - at, alphabet)
            starts.append(s + at)
            hashes.append(h)
            at = stop
        start = np.concatenate(starts) if starts else np.empty(0, np.int64)
        first = np.searchsorted(start, edges)
        rows = np.repeat(np.arange(end - row), np.diff(first))
        yield row, end, Words(rows, np.concatenate(hashes) if hashes else np.empty(0, np.uint64), first)
        row = end


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first word and hash of every run of ``size`` words within a row."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words.hash[k : k + n] * _ORDER[k % 64] + np.uint64(k)
    whole = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return whole, mix(total[whole])
