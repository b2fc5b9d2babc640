"""Words of whole texts as numpy arrays, for use inside Arrow functions.

A batch of texts is one byte buffer; words are ranges of it.  Finding and
hashing words then takes a few array operations for millions of words at once,
and memory is bounded by cutting batches into pieces of a few megabytes.  A
null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 6 << 20


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes that belong to a word.  In UTF-8 every character beyond ASCII consists of bytes from 0x80 up.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
LETTERS_DIGITS = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Low bytes of a 64-bit word kept for 0 to 8 bytes of text.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """Words of a run of texts: ``data[start[i]:end[i]]`` is word i, and text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``text``, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = size[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find the words of each text; with ``lower``, A-Z count as a-z.

    ``word_bytes`` tells for each byte whether it belongs to a word.  It may also hold
    classes 0 to 3; a word then also ends where bytes of class 1 and 2 meet.
    """
    if not len(texts):
        return Words(np.zeros(8, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64))
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bound = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bound[-1] - bound[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        raw = np.frombuffer(content, np.uint8)[bound[0] : bound[-1]]
        data[:size] = _LOWER[raw] if lower else raw
    bound = bound - bound[0]
    kind = word_bytes[data].view(np.uint8)
    kind[size:] = 0
    edge = np.zeros(size + 8, bool)  # where a text begins
    edge[bound] = True
    edge[1:] |= kind[1:] ^ kind[:-1] == 3
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:]
    ends = inside[:-1] & (~inside[1:] | edge[1:])
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bound))


def mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def hashes(words: Words) -> np.ndarray:
    """A 64-bit number for each word, the same for equal words in every task."""
    eight = np.ndarray((len(words.data) - 7,), np.uint64, words.data, strides=(1,))
    length = words.end - words.start
    h = mix((length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[words.start] & _KEEP[np.minimum(length, 8)]))
    at, more = 8, np.flatnonzero(length > 8)
    while len(more):
        rest = length[more] - at
        h[more] = mix((h[more] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[words.start[more] + at] & _KEEP[np.minimum(rest, 8)]))
        more = more[rest > 8]
        at += 8
    return h


def sequence_hashes(h: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit number for each run of ``length`` consecutive hashes (also runs that cross texts)."""
    n = max(0, len(h) - length + 1)
    out = np.full(n, seed + length, np.uint64)
    for k in range(length):
        out = mix((out * np.uint64(0x9E3779B97F4A7C15)) ^ h[k : k + n])
    return out


def joined(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words (those of ``keep``) with one space after each: bytes, and each word's start and end there."""
    start, end = (words.start, words.end) if keep is None else (words.start[keep], words.end[keep])
    length = end - start
    stop = np.cumsum(length + 1)
    size = int(stop[-1]) if len(stop) else 0
    out = np.full(size, 32, np.uint8)
    letter = np.ones(size, bool)
    letter[stop - 1] = False
    change = np.zeros(len(words.data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1  # a word may begin where the last one of another text ends
    out[letter] = words.data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    return out, stop - 1 - length, stop - 1
