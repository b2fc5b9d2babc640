"""Removal of long passages that occur more than once, in one text or in several.

A passage of ``window`` words is repeated if the suffix tree of all texts has an
internal node at that depth on its path.  Suffixes are cut off at that depth, since
nothing below changes the answer.  The nodes are found in two steps:

1. Each suffix is named by a 64-bit number, built by doubling from the names of its
   first 1, 2, 4, ... words.  Leading bits of the names, as many as it takes for a group
   to fit into memory, split the suffixes into groups.  A name that occurs once has no
   node; different passages can share a name, so the others are only candidates.
2. Candidates are compared by their words.  They are grouped by the phrase with the
   lowest hash inside them, which equal passages have in common.  Neighbours mostly
   share that phrase and travel as one stretch of text.  A group sorts its suffixes by
   words, again by doubling; those of equal rank lie below one node.

Texts are held in shards of a few megabytes.  A shard sends each name and each stretch
to its group once, however often it occurs there, so a passage that a third of all texts
share weighs no more than any other.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, hashes, joined, mix, pieces, split
from vitrine.llm.work import saved

WINDOW = 35
GROUP_NAMES = 1 << 21


def _runs(name: np.ndarray, length: int, pair: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Combine the values of ``length`` neighbours, at each position, by doubling."""
    size = 1
    while 2 * size <= length:
        name = pair(name[:-size], name[size:], size)
        size *= 2
    if size < length:  # two overlapping runs span the rest
        name = pair(name[: size - length], name[length - size :], size)
    return name


def _named(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    return mix((first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(size)))


def _begins(words: Words, window: int) -> np.ndarray:
    """Positions with ``window`` words of one text ahead."""
    at = np.arange(len(words.start))
    return at[at + window <= np.repeat(words.first[1:], words.counts)]


def suffix_names(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with ``window`` words of one text ahead, and the names of these passages."""
    at = _begins(words, window)
    return at, _runs(hashes(words), window, _named)[at]


def _packed(names: np.ndarray) -> bytes:
    """Ascending numbers as differences, byte planes apart, so that general compression saves the high bytes."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: memoryview | bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _stored(piece: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(piece)
    return sink.getvalue().to_pybytes()


def _make_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        yield pa.RecordBatch.from_arrays([pa.array([random.getrandbits(63)]), pa.array([_stored(piece)], pa.binary())], ["shard", "content"])


def _texts(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _send_names(window: int, bits: int):
    """One row for each shard and group: the distinct names, ascending."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard"), batch.column("content"), strict=True):
                _, names = suffix_names(split(_texts(content).column("text")), window)
                names = np.unique(names)
                group = (names >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(names), np.int64)
                begin = np.flatnonzero(np.diff(group, prepend=-1))
                packed = [_packed(part) for part in np.split(names, begin[1:])] if len(begin) else []
                columns = [pa.array(group[begin]), pa.array([shard.as_py()] * len(begin), pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "names"])

    return run


def _deep_nodes(group: pa.Table) -> pa.Table:
    """For each shard's names in a group, a bit that tells whether another shard has the name."""
    lists = [_unpacked(x.as_buffer()) for x in group.column("names")]
    names = np.sort(np.concatenate(lists))
    shared = names[1:][names[1:] == names[:-1]]
    every = np.concatenate(lists)
    begin, end = (np.searchsorted(shared, every, side=side) for side in ("left", "right"))
    bits = [np.packbits(x).tobytes() for x in np.split(begin < end, np.cumsum([len(x) for x in lists])[:-1])]
    return pa.table([group.column("shard"), group.column("part"), pa.array(bits, pa.binary())], ["shard", "part", "bits"])


def _candidates(words: Words, window: int, bits: int, answers: pa.Scalar) -> np.ndarray:
    """Where passages begin whose name occurs again."""
    at, names = suffix_names(words, window)
    distinct, which, count = np.unique(names, return_inverse=True, return_counts=True)
    repeated = count > 1
    for answer in answers.values if answers.is_valid else ():
        low, high = answer["part"].as_py(), answer["part"].as_py() + 1
        a = np.searchsorted(distinct, np.uint64(low << (64 - bits))) if bits else 0
        b = np.searchsorted(distinct, np.uint64(high << (64 - bits))) if high < 1 << bits else len(distinct)
        repeated[a:b] |= np.unpackbits(np.frombuffer(answer["bits"].as_buffer(), np.uint8), count=b - a).astype(bool)
    return at[repeated[which]]


def _send_stretches(window: int, bits: int):
    """One row for each shard and group: distinct stretches of candidates, a line each, and where they begin.

    ``known`` lists passages that a shard finds repeated by itself, as their whole stretch is.
    """
    length = 1 << max(0, (window // 2).bit_length() - 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content, answers in zip(*(batch.column(c) for c in ("shard", "content", "answers")), strict=True):
                words = split(_texts(content).column("text"))
                begins = _candidates(words, window, bits, answers)
                if not len(begins):
                    continue
                phrases = _runs(hashes(words), length, _named)
                lowest = _runs(np.arange(len(phrases)), window - length + 1, lambda a, b, _, h=phrases: np.where(h[b] < h[a], b, a))[begins]
                new = (np.diff(begins, prepend=-2) != 1) | (np.diff(lowest, prepend=-1) != 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(begins)) - 1
                data, start, end = joined(words)
                data = data.tobytes()
                texts = [data[a:b] for a, b in zip(start[begins[first]].tolist(), end[begins[last] + window - 1].tolist(), strict=True)]
                which = pa.array(texts, pa.binary()).dictionary_encode().indices.to_numpy()
                _, one, count = np.unique(which, return_index=True, return_counts=True)
                known = begins[(count > 1)[which][np.cumsum(new) - 1]]
                group = (mix(phrases[lowest[first[one]]]) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(one), np.int64)
                order = np.lexsort((one, group))
                one, group = one[order], group[order]
                cut = np.flatnonzero(np.diff(group, prepend=-1))
                parts = np.split(one, cut[1:])
                columns = [
                    pa.array(group[cut]),
                    pa.array([shard.as_py()] * len(cut), pa.int64()),
                    pa.array([b"\n".join([texts[i] for i in part.tolist()]) for part in parts], pa.binary()),
                    pa.array([_packed(begins[first[part]].astype(np.uint64)) for part in parts], pa.binary()),
                    pa.array([_packed(x.astype(np.uint64)) for x in np.array_split(known, len(cut))], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "stretches", "places", "known"])

    return run


def _compare(window: int):
    """For each shard's stretches in a group, where passages begin whose words occur again."""

    def run(group: pa.Table) -> pa.Table:
        lines = [x.as_py().split(b"\n") for x in group.column("stretches")]
        words = split(pa.array([line for part in lines for line in part], pa.string()))
        data, start, _ = joined(words)
        ends = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
        each = pa.Array.from_buffers(pa.large_binary(), len(start), [None, ends, pa.py_buffer(data)])
        word = each.dictionary_encode().indices.to_numpy().astype(np.int64)
        rank = _runs(word, window, lambda a, b, _: np.unique(a * len(word) + b, return_inverse=True)[1])
        at = _begins(words, window)
        found = at[np.bincount(rank[at])[rank[at]] > 1]
        line = np.searchsorted(words.first, found, side="right") - 1
        places = np.concatenate([_unpacked(x.as_buffer()) for x in group.column("places")]).astype(np.int64)
        begins = np.split(places[line] + found - words.first[line], np.searchsorted(line, np.cumsum([len(part) for part in lines])[:-1]))
        known = [_unpacked(x.as_buffer()).astype(np.int64) for x in group.column("known")]
        packed = [_packed(np.union1d(a, b).astype(np.uint64)) for a, b in zip(begins, known, strict=True)]
        return pa.table([group.column("shard"), pa.array(packed, pa.binary())], ["shard", "begins"])

    return run


def _remove(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, repeated in zip(batch.column("content"), batch.column("repeated"), strict=True):
                piece = _texts(content)
                words = split(piece.column("text"))
                gone = np.zeros(len(words.start) + 1, np.int64)
                begins = [_unpacked(x.as_buffer()).astype(np.int64) for x in repeated.values] if repeated.is_valid else []
                begins = np.unique(np.concatenate([np.zeros(0, np.int64), *begins]))
                gone[begins] += 1
                np.add.at(gone, begins + window, -1)
                yield _kept(piece, words, np.cumsum(gone[:-1]) > 0)

    return run


def _kept(piece: pa.RecordBatch, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    upto = np.concatenate([[0], np.cumsum(~gone)])[words.first]  # words kept before each text
    data, start, end = joined(words, np.flatnonzero(~gone))
    begin, stop = np.append(start, len(data))[upto[:-1]], np.append(end, 0)[upto[1:] - 1]
    data = data.tobytes()
    texts = [data[a:b].decode() if n else "" for a, b, n in zip(begin.tolist(), stop.tolist(), np.diff(upto).tolist(), strict=True)]
    columns = [piece.column("key"), pa.array(words.counts), pa.array(words.counts - np.diff(upto)), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", group_names: int = GROUP_NAMES) -> DataFrame:
    """``(key, n_words, n_removed, kept)`` for each row of ``docs``.

    Every word of a passage of ``window`` words that also begins anywhere else is
    removed, at all its places; ``kept`` joins the other words by single spaces.
    Words are separated by white space and compared as they are.  A null text has no
    words; texts shorter than ``window`` keep all.  Repeated rows repeat each other.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shards = saved(rows.mapInArrow(_make_shards, "shard long, content binary"), "shards", "uncompressed")
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    bits = max(0, int(size) // (6 * group_names)).bit_length()
    names = shards.mapInArrow(_send_names(window, bits), "part long, shard long, names binary")
    nodes = names.groupBy("part").applyInArrow(_deep_nodes, "shard long, part long, bits binary")
    answers = nodes.groupBy("shard").agg(F.collect_list(F.struct("part", "bits")).alias("answers"))
    kind = rows.schema["key"].dataType.simpleString()
    # Both joins deal out the shards alike, so that Spark moves them once.
    sent = shards.join(answers, "shard", "left").mapInArrow(_send_stretches(window, bits), "part long, shard long, stretches binary, places binary, known binary")
    repeated = sent.groupBy("part").applyInArrow(_compare(window), "shard long, begins binary").groupBy("shard").agg(F.collect_list("begins").alias("repeated"))
    kind = rows.schema["key"].dataType.simpleString()
    found = shards.join(repeated, "shard", "left").select("content", "repeated")
    return found.mapInArrow(_remove(window), f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
