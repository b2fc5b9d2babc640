"""Benchmark passages in training texts, found through a stored positional inverted index.

The index holds, for each shard of texts, every distinct word with the ascending
list of its positions.  A passage is looked up in each shard by its rarest word:
that word's positions, less its offset in the passage, are candidate beginnings,
and the lists of the other words, likewise adjusted, thin them out.  A word at its
exact offset gives a phrase match; a deviation of at most ``slop`` words gives a
proximity match.  Shards are made and searched independently, so neither a
frequent word nor a frequent passage gathers in one task.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import LETTERS_DIGITS, hashes, pieces, split
from vitrine.llm.work import saved

WINDOW = 10
BLOCK_WINDOWS = 1 << 16
CANDIDATES = 1 << 21


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all words of ``docs`` and return it.

    One row is one shard: its texts' ``keys`` in order, ``first`` (position of each
    text's first word), the sorted ``terms`` (64-bit word hashes), ``ends`` (where
    each term's list ends) and ``positions``, the last four as little-endian arrays.
    Words are runs of letters and digits, A-Z lower-cased; null texts have none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split(piece.column("text"), LETTERS_DIGITS, lower=True)
            h = hashes(words)
            order = np.argsort(h, kind="stable")
            h = h[order]
            ends = np.append(np.flatnonzero(h[1:] != h[:-1]) + 1, len(h)) if len(h) else np.zeros(0, np.int64)
            keys = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column("key"))
            binary = [words.first.astype("<u4"), h[ends - 1], ends.astype("<u4"), order.astype("<u4")]
            columns = [pa.array([random.getrandbits(63)]), keys, *(pa.array([x.tobytes()], pa.binary()) for x in binary)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", "first", "terms", "ends", "positions"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return saved(rows.mapInArrow(run, f"shard long, keys array<{kind}>, first binary, terms binary, ends binary, positions binary"), "postings")


@dataclass
class Passages:
    """A block of distinct word windows and the items that hold each."""

    words: np.ndarray  # one row of word hashes each, 0 after a short window's end
    length: np.ndarray
    items: list[list]


def passages(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW, block: int = BLOCK_WINDOWS) -> Iterator[Passages]:
    """All windows of ``window`` consecutive words of the items, in blocks of bounded size.

    An item of fewer words, but not none, is one window.
    """
    found: dict[bytes, list] = {}

    def done() -> Passages:
        rows = np.zeros((len(found), window), np.uint64)
        length = np.zeros(len(found), np.int64)
        for i, w in enumerate(found):
            length[i] = len(w) // 8
            rows[i, : length[i]] = np.frombuffer(w, np.uint64)
        return Passages(rows, length, list(found.values()))

    for row in items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).toLocalIterator():
        h = hashes(split(pa.array([row.text], pa.string()), LETTERS_DIGITS, lower=True))
        for i in range(max(1, len(h) - window + 1) if len(h) else 0):
            holders = found.setdefault(h[i : i + window].tobytes(), [])
            if row.key not in holders[-1:]:
                holders.append(row.key)
            if len(found) >= block:
                yield done()
                found = {}
    if found:
        yield done()


def _ragged(low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``low``: each number's range, and the number."""
    owner = np.repeat(np.arange(len(low)), count)
    return owner, low[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]


def find(first: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, block: Passages, slop: int) -> Iterator[tuple]:
    """Matches in one shard: arrays of window number, text number, position and whether the match is exact."""
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    size = ends.astype(np.int64) - begins
    lists = np.repeat(np.arange(len(terms), dtype=np.uint64), size) << np.uint64(32) | positions.astype(np.uint64)
    rank = np.minimum(np.searchsorted(terms, block.words), len(terms) - 1)
    used = np.arange(block.words.shape[1]) < block.length[:, None]
    whole = np.flatnonzero(((terms[rank] == block.words) | ~used).all(axis=1))
    rank, used = rank[whole], used[whole]
    count = np.where(used, size[rank], len(positions) + 1)
    rarest_first = np.argsort(count, axis=1, kind="stable")
    least = count[np.arange(len(whole)), rarest_first[:, 0]]
    cut = np.searchsorted(np.cumsum(least), np.arange(CANDIDATES, least.sum() + CANDIDATES, CANDIDATES), side="right")
    low = 0
    for high in np.unique(np.append(cut, len(whole))).tolist():
        if high == low:
            continue
        part = np.arange(low, high)
        low = high
        offset = rarest_first[part, 0]
        w, at = _ragged(begins[rank[part, offset]], least[part])
        at = positions[at].astype(np.int64) - offset[w]
        w = part[w]
        exact = np.ones(len(w), bool)
        length = block.length[whole[w]]
        text = np.searchsorted(first, at, side="right") - 1
        inside = (at >= 0) & (at + length <= first[np.minimum(text + 1, len(first) - 1)])
        w, at, exact = w[inside], at[inside], exact[inside]
        for k in range(1, block.words.shape[1]):
            column = rarest_first[w, k]
            wanted = rank[w, column].astype(np.uint64) << np.uint64(32) | (at + column).astype(np.uint64)
            i = np.searchsorted(lists, wanted)
            after = lists[np.minimum(i, len(lists) - 1)] - wanted  # wraps to a huge number when there is none
            before = wanted - lists[np.maximum(i - 1, 0)]
            skip = ~used[w, column]
            near = skip | (after <= slop) | (before <= slop)
            exact &= skip | (after == 0)
            w, at, exact = w[near], at[near], exact[near]
        yield whole[w], np.searchsorted(first, at, side="right") - 1, at, exact


def _search(block: Passages, slop: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, keys = batch.column("shard")[row].as_py(), batch.column("keys")[row].values
                arrays = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in (("first", "<u4"), ("terms", "<u8"), ("ends", "<u4"), ("positions", "<u4")))
                first, terms, ends, positions = arrays
                first = first.astype(np.int64)
                n = len(first) - 1
                hit = np.zeros(len(positions) + 1, np.int32)
                items: dict[int, set] = {}
                close: dict[int, set] = {}
                for w, text, at, exact in find(first, terms, ends, positions, block, slop) if len(terms) else ():
                    np.add.at(hit, at[exact], 1)
                    np.add.at(hit, at[exact] + block.length[w[exact]], -1)
                    for kind, chosen in ((items, exact), (close, ~exact)):
                        for pair in np.unique(text[chosen] * len(block.items) + w[chosen]).tolist():
                            kind.setdefault(pair // len(block.items), set()).update(block.items[pair % len(block.items)])
                # Covered runs, cut at text bounds.
                marks = np.zeros(len(positions) + 1, bool)
                marks[first] = True
                on = np.append(np.cumsum(hit[:-1]) > 0, False)
                starts = np.flatnonzero(on & (marks | np.concatenate([[True], ~on[:-1]])))
                stops = np.flatnonzero(np.concatenate([[False], on[:-1]]) & (marks | ~on))
                owner = np.searchsorted(first, starts, side="right") - 1
                bound = np.searchsorted(owner, np.arange(n + 1))
                spans = [pa.ListArray.from_arrays(pa.array(bound, pa.int32()), pa.array(x - first[owner], pa.int64())) for x in (starts, stops)]
                lists = [pa.array([sorted(x for x in kind.get(t, ()) if x is not None) for t in range(n)], pa.list_(pa.string())) for kind in (items, close)]
                columns = [pa.array(np.full(n, shard)), pa.array(np.arange(n)), keys, pa.array(np.diff(first)), *spans, *lists]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "place", "key", "n_words", "starts", "stops", "items", "near_items"])

    return run


def contaminated(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 2, key: str = "item_id", text: str = "text") -> DataFrame:
    """For each indexed text: ``key``, ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    ``n_hit`` counts the words inside exact occurrences of any window of ``items``;
    ``items`` lists the items (keys as strings) with such a window, ``near_items`` those with a window
    whose words all occur within ``slop`` words of their places, but not exactly.
    Items without words match nothing; items with a null key count towards ``n_hit``
    only.  Without items, every text is clean.
    """
    schema = "shard long, place long, key {}, n_words long, starts array<long>, stops array<long>, items array<string>, near_items array<string>"
    schema = schema.format(index.schema["keys"].dataType.elementType.simpleString())
    none = Passages(np.zeros((0, window), np.uint64), np.zeros(0, np.int64), [])
    found = None
    for block in passages(items, key, text, window):
        part = index.mapInArrow(_search(block, slop), schema)
        found = part if found is None else found.union(part)
    found = index.mapInArrow(_search(none, slop), schema) if found is None else found
    # A text has one row for each block of windows, so what is gathered is bounded by the text itself.
    merged = found.groupBy("shard", "place").agg(
        F.first("key").alias("key"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "stops")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
    )
    n_hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.stops - F.greatest(a.reach, s.starts))).alias("n"), F.greatest(a.reach, s.stops).alias("reach")
        ),
        lambda a: a.n,
    )
    return merged.select("key", "n_words", n_hit.alias("n_hit"), "items", "near_items")
