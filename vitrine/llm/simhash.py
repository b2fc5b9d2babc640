"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; bit b is set if more than half of a text's shingle
hashes have it.  Texts whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked texts form groups.

The search is exact.  The bits are cut into ``max_bits + SPARE`` segments, and two
linked fingerprints agree on all but at most ``max_bits`` of them.  So for each
choice of ``SPARE`` segments, fingerprints are rearranged with these segments on
top, sorted by their rank in Gray order and dealt out by the top bits: linked
fingerprints meet in at least one choice.  A group there can't outgrow
2 ** (64 - top bits) distinct values.  Inside a group a hierarchy over the Gray
order keeps, for each node, the bits that all values below share; whole pairs of
nodes are pruned when their shared bits alone differ too often.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.components import components
from vitrine.llm.words import joined, pieces, split
from vitrine.llm.work import saved

BITS = 64
SPARE = 4
FANOUT = 16
CHUNK_PAIRS = 1 << 18


def majority_bits(h: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprint of each text from its ``counts[t]`` consecutive hashes; 0 without any."""
    out = np.zeros(len(counts), np.uint64)
    has = np.flatnonzero(counts)
    if not len(has):
        return out
    n = counts[has]
    # Eight one-byte counters fit into a number, so bits are counted in runs of at most 255 hashes.
    runs = -(-n // 255)
    run_text = np.repeat(np.arange(len(n)), runs)
    first_run = np.cumsum(runs) - runs
    begins = (np.cumsum(n) - n)[run_text] + 255 * (np.arange(len(run_text)) - first_run[run_text])
    for k in range(8):
        ones = np.add.reduceat((h >> np.uint64(k)) & np.uint64(0x0101010101010101), begins)
        total = np.add.reduceat(ones.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for j in range(8):
            out[has] |= (2 * total[:, j] > n).astype(np.uint64) << np.uint64(8 * j + k)
    return out


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = split(texts, lower=True)
    data, start, end = joined(words)
    data = data.tobytes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    low = words.first[:-1][text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    high = np.minimum(low + shingle, words.first[1:][text]) - 1
    h = [xxh64_intdigest(data[a:b], 42) for a, b in zip(start[low].tolist(), end[high].tolist(), strict=True)]
    return majority_bits(np.array(h, np.uint64), counts)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(key, fingerprint)`` for each row; the fingerprint is a signed long.

    Shingles are ``shingle`` consecutive white-space words, A-Z lower-cased, repeats
    included.  A text with fewer words is one shingle; null and empty texts have
    fingerprint 0.  Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = text_fingerprints(piece.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(found)], [key, "fingerprint"])

    rows = docs.select(F.col(key), F.col(text).alias("text"))
    schema = rows.select(key, F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


def _arrangements(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each choice of segments: bits on top, and all segments (low bit, width) from the top down."""
    parts = max_bits + SPARE
    bound = [BITS * i // parts for i in range(parts + 1)]
    segments = [(a, b - a) for a, b in zip(bound, bound[1:], strict=False)]
    out = []
    for top in combinations(range(parts), SPARE):
        order = [segments[i] for i in top] + [s for i, s in enumerate(segments) if i not in top]
        out.append((sum(segments[i][1] for i in top), order))
    return out


def _rearranged(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(values)
    for low, width in order:
        out = (out << np.uint64(width)) | ((values >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray sequence, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over values in Gray order; a node knows the bits that all values below it share."""

    def __init__(self, values: np.ndarray):
        self.ones, self.zeros = [values], [~values]
        while len(self.ones[-1]) > 1:
            begins = np.arange(0, len(self.ones[-1]), FANOUT)
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], begins))
            self.zeros.append(np.bitwise_and.reduceat(self.zeros[-1], begins))

    def _labels(self, own: np.ndarray) -> list[np.ndarray]:
        """For each level the label that all values below a node share, or -1."""
        out = [own]
        for _ in self.ones[1:]:
            begins = np.arange(0, len(out[-1]), FANOUT)
            low, high = np.minimum.reduceat(out[-1], begins), np.maximum.reduceat(out[-1], begins)
            out.append(np.where(low == high, low, -1))
        return out

    def groups(self, max_bits: int) -> np.ndarray:
        """For each value the smallest position that it reaches over links of at most ``max_bits`` differing bits."""
        own = np.arange(len(self.ones[0]))
        labels = self._labels(own)
        root = np.zeros(1, np.int64)
        todo = [(len(self.ones) - 1, root, root)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > CHUNK_PAIRS:  # a bounded part now, the rest later
                todo.append((level, a[CHUNK_PAIRS:], b[CHUNK_PAIRS:]))
                a, b = a[:CHUNK_PAIRS], b[:CHUNK_PAIRS]
            ones, zeros = self.ones[level], self.zeros[level]
            apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
            known = (labels[level][a] == labels[level][b]) & (labels[level][a] >= 0)
            near = (apart <= max_bits) & ~known
            a, b = a[near], b[near]
            if not len(a):
                continue
            if level:
                i, j = (x.ravel() for x in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
                a, b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
                real = (a <= b) & (b < len(self.ones[level - 1]))
                todo.append((level - 1, a[real], b[real]))
            else:
                own = _merged(own, a, b)
                labels = self._labels(own)
        return own


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking the pairs: the smallest label of each group."""
    label = label.copy()
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(label, end, low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def _deal(max_bits: int):
    """Each value in every arrangement: its number, top bits and Gray rank."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for k, (top, order) in enumerate(_arrangements(max_bits)):
                rank = gray_rank(_rearranged(values, order))
                head = (rank >> np.uint64(BITS - top)).view(np.int64)
                columns = [np.full(len(values), k, np.int32), head, rank.view(np.int64) ^ np.int64(-(1 << 63)), values.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["arrangement", "head", "rank", "value"])

    return run


def _search(max_bits: int):
    """Links inside each group of equal ``arrangement`` and ``head``, which lie together and in Gray order."""

    def found(k: np.ndarray, head: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        change = np.flatnonzero((k[1:] != k[:-1]) | (head[1:] != head[:-1])) + 1
        low, high = np.concatenate([[0], change]), np.concatenate([change, [len(k)]])
        several = high - low > 1
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for x, y in zip(low[several], high[several], strict=True):
            group = values[x:y]
            own = GrayIndex(group).groups(max_bits)
            linked = own != np.arange(len(own))
            a.append(group[linked])
            b.append(group[own[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last group seen may go on in the next batch
        for batch in batches:
            k, head, values = (batch.column(c).to_numpy() for c in ("arrangement", "head", "value"))
            now = (k, head, values.view(np.uint64))
            if rest is not None:
                now = tuple(np.concatenate(x) for x in zip(rest, now, strict=True))
            k, head, _ = now
            if not len(k):
                continue
            same = (k == k[-1]) & (head == head[-1])
            cut = int(np.argmax(same))
            rest = tuple(x[cut:] for x in now)
            if cut:
                yield found(*(x[:cut] for x in now))
        if rest is not None:
            yield found(*rest)

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest key that the row reaches over links between
    fingerprints, its own included.  Rows with equal fingerprints count once in the
    search, so exact copies cost nothing there.  A null key groups like any
    other row but never names a group, unless all its members are null.
    """
    prints = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = prints.select("fingerprint").distinct()
    dealt = distinct.mapInArrow(_deal(max_bits), "arrangement int, head long, rank long, value long")
    links = dealt.repartition("arrangement", "head").sortWithinPartitions("arrangement", "head", "rank").mapInArrow(_search(max_bits), "a long, b long")
    roots = components(links)
    placed = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min(key).alias("component_id"))
    return placed.join(names, "root").select(key, "fingerprint", "component_id")
