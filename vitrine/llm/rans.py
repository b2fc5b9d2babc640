"""Range asymmetric numeral system (rANS) over numpy arrays.

Symbols are dealt in turn to many lanes, each with a state of its own; all lanes
share one stream of 32-bit words, so one array operation codes a symbol for every
lane.  Checkpoints keep the lanes' states and the place in the stream every few
steps, and decoding starts at all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)


@dataclass
class Frequencies:
    """Frequency of each symbol, scaled to a sum of 2 ** bits; symbols that occur have 1 at least."""

    each: np.ndarray
    bits: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        seen = int((counts > 0).sum())
        bits = max(12, (max(seen, 1) - 1).bit_length() + 4)
        if not seen:
            return cls(np.zeros(len(counts), np.uint64), bits)
        scaled = np.where(counts > 0, np.maximum(1, counts * ((1 << bits) - seen) // counts.sum()), 0)
        scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
        return cls(scaled.astype(np.uint64), bits)

    def __post_init__(self):
        self.before = np.cumsum(self.each) - self.each
        self.symbol = np.repeat(np.arange(len(self.each), dtype=np.uint32), self.each.astype(np.int64))


@dataclass
class Block:
    """``n`` coded symbols: words of the stream, lane states at each checkpoint, and where each reads on."""

    n: int
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray


def encode(symbols: np.ndarray, table: Frequencies) -> Block:
    n = len(symbols)
    lanes = min(LANES, max(1, n // 64))
    steps = -(-n // lanes)
    padded = np.full(steps * lanes, np.argmax(table.each), np.int64)
    padded[:n] = symbols
    padded = padded.reshape(steps, lanes)
    bits, full = np.uint64(table.bits), np.uint64(63 - table.bits)
    x = np.full(lanes, _LOW, np.uint64)
    out, states, left, sent = [], [], [], 0
    for t in range(steps - 1, -1, -1):  # backwards, so that decoding runs forwards
        f, before = table.each[padded[t]], table.before[padded[t]]
        big = (x >> full) >= f
        low = x[big]
        out.append(low.astype("<u4"))
        sent += len(low)
        x[big] = low >> _32
        times = x // f
        x = (times << bits) + (x - times * f) + before
        if t % CHECKPOINT_STEPS == 0:
            states.append(x.copy())
            left.append(sent)
    words = np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")
    return Block(n, words, np.array(states[::-1], np.uint64).reshape(-1, lanes), sent - np.array(left[::-1], np.int64))


def decode(block: Block, table: Frequencies) -> np.ndarray:
    if not block.n:
        return np.zeros(0, np.uint32)
    x, at = block.states.copy(), block.offsets.copy()
    parts, lanes = x.shape
    steps = -(-block.n // lanes)
    out = np.zeros((parts, CHECKPOINT_STEPS, lanes), np.uint32)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for t in range(min(steps, CHECKPOINT_STEPS)):
        on = parts if (parts - 1) * CHECKPOINT_STEPS + t < steps else parts - 1  # the last part may be shorter
        slot = x[:on] & mask
        s = table.symbol[slot.astype(np.int64)]
        out[:on, t] = s
        now = table.each[s] * (x[:on] >> bits) + slot - table.before[s]
        small = now < _LOW
        place = np.cumsum(small, axis=1) + (at[:on, None] - 1)
        now[small] = (now[small] << _32) | block.words[place[small]]
        at[:on] += small.sum(axis=1)
        x[:on] = now
    return out.reshape(-1)[: block.n]
