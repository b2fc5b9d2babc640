"""Token ids of a corpus in compressed files, in the order of the documents' keys.

The files are Parquet, written and read by Spark, so any file system will do.  A
row is an independent block of whole documents: their keys and lengths, the ids
coded by :mod:`vitrine.llm.rans` with frequencies that all blocks share, and a
checksum.  ``frequencies`` beside ``blocks`` holds the shared table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from vitrine.llm import rans
from vitrine.llm.words import SPACED, Words, hashes, pieces, split
from vitrine.llm.work import saved

BLOCK_IDS = 1 << 20
PIECE_BYTES = 4 << 20
# Words given to the tokenizer at once, and words whose ids a task keeps.
CHUNK_WORDS = 5000
KEPT_WORDS = 1 << 19


# The tokenizer never joins text across white space, nor a letter or digit with common
# punctuation.  So words (class 1) and marks beside them (class 2) are encoded apart,
# and each once.  Apostrophes, the marks of special tokens and characters beyond ASCII
# (class 3) stay with what surrounds them.
_CLASS = SPACED.astype(np.uint8) * 3
_CLASS[[c for c in range(128) if chr(c).isalnum()]] = 1
_CLASS[list(b'!"#$%&()*+,-./:;=?@[]^_`{}~')] = 2


class WordEncoder:
    """Ids of distinct words; those of recent words are kept."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Words of Latin letters need no normalizing or splitting, which cost more than the vocabulary's own work.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    def _forget(self) -> None:
        self.h, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin = self.size = np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin, their number, and all ids."""
        plain = np.fromiter((w.isalpha() and (w.isascii() or (max(w) < "\u0250" and "\u0130" not in w)) for w in words), bool, len(words))
        begin, size, ids, sent = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [np.zeros(0, np.uint32)], 0
        for tokenizer, which in ((self.plain, np.flatnonzero(plain)), (self.tokenizer, np.flatnonzero(~plain))):
            for low in range(0, len(which), CHUNK_WORDS):
                at = which[low : low + CHUNK_WORDS]
                part = [words[i] for i in at.tolist()]
                text = " ".join(part)
                found = tokenizer.encode(text.lower() if tokenizer is self.plain else text, add_special_tokens=False)
                starts = np.cumsum([0, *(len(w) + 1 for w in part[:-1])])
                word = np.searchsorted(starts, np.fromiter((a for a, _ in found.offsets), np.int64, len(found)), side="right") - 1
                size[at] = np.bincount(word, minlength=len(part))
                begin[at] = sent + np.cumsum(size[at]) - size[at]
                ids.append(np.array(found.ids, np.uint32))
                sent += len(found)
        return begin, size, np.concatenate(ids)

    def __call__(self, h: np.ndarray, word: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct word hashes, ascending: where each one's ids begin, their number, and the ids; ``word`` gives the words at positions."""
        if len(self.h) > KEPT_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(h, self.h, assume_unique=True))
        begin, size, ids = self._encode(word(new))
        begin += len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        known = np.concatenate([self.h, h[new]])
        order = np.argsort(known, kind="stable")
        self.h, self.begin, self.size = known[order], np.concatenate([self.begin, begin])[order], np.concatenate([self.size, size])[order]
        at = np.searchsorted(self.h, h)
        return self.begin[at], self.size[at], self.ids


def _lower_plain(words: Words) -> None:
    """Write A-Z as a-z, as the tokenizer does, but not in words with a combining accent, which may join with one case only, or with marks of special tokens."""
    data = words.data
    odd = np.flatnonzero((data == 0xCC) | (data == 0xCD) | (data == ord("<")) | (data == ord("|")))  # accents begin with 0xCC or 0xCD
    which = np.unique(np.searchsorted(words.start, odd, side="right") - 1)
    size = words.end[which] - words.start[which]
    at = np.repeat(words.start[which] - np.cumsum(size) + size, size) + np.arange(size.sum())
    kept = data[at]
    data += ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    data[at] = kept


def _token_ids(encoder: WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each followed by ``end_id``, and their number for each text."""
    words = split(texts, _CLASS)
    _lower_plain(words)
    h, one, word = np.unique(hashes(words), return_index=True, return_inverse=True)

    def spelled(at: np.ndarray) -> list[str]:
        return [words.data[a:b].tobytes().decode() for a, b in zip(words.start[one[at]].tolist(), words.end[one[at]].tolist(), strict=True)]

    begin, size, ids = encoder(h, spelled)
    length = size[word]
    stop = np.concatenate([[0], np.cumsum(length)])
    upto = stop[words.first]  # ids before each text, without end ids
    out = np.full(int(stop[-1]) + len(texts), end_id, np.uint32)
    own = np.ones(len(out), bool)
    own[upto[1:] + np.arange(len(texts))] = False
    out[own] = ids[np.repeat(begin[word] - stop[:-1], length) + np.arange(stop[-1])]
    return out, np.diff(upto) + 1


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", id_bytes: int = 4) -> DataFrame:
    """``(key, ids)`` for each row; ids are little-endian unsigned numbers of ``id_bytes`` bytes and end with ``end_id``.

    A null text counts as empty.  The tokenizer must split at white space.  An id too large for ``id_bytes`` fails.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encoder = WordEncoder(definition)
        for piece in pieces(batches, "text", PIECE_BYTES):
            ids, size = _token_ids(encoder, piece.column("text"), end_id)
            if int(ids.max(initial=0)) >> (8 * id_bytes):
                raise ValueError(f"token id {ids.max()} needs more than {id_bytes} bytes")
            bound = np.concatenate([[0], np.cumsum(size)]) * id_bytes
            binary = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bound.astype(np.int64)), pa.py_buffer(ids.astype(f"<u{id_bytes}"))])
            yield pa.RecordBatch.from_arrays([piece.column("key"), binary.cast(pa.binary())], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary")


def _count(id_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                now = np.bincount(np.frombuffer(value.as_buffer(), f"<u{id_bytes}"), minlength=len(total))
                now[: len(total)] += total
                total = now
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return run


def _table(counts: DataFrame) -> rans.Frequencies:
    """The shared frequencies; their number is bounded by the tokenizer's vocabulary."""
    rows = counts.toPandas()
    each = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    each[rows["id"]] = rows["n"]
    return rans.Frequencies.of(each)


def _write_blocks(table: rans.Frequencies, id_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            coded = rans.encode(np.concatenate(ids), table)
            binary = [x.tobytes() for x in (coded.words, coded.states, coded.offsets)]
            check = zlib.crc32(b"".join(binary))
            held = pa.concat_arrays(keys)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (held, pa.array([len(x) for x in ids], pa.int64()))]
            numbers = [pa.array([x], pa.int64()) for x in (part, start, coded.n, check)]
            return pa.RecordBatch.from_arrays([*numbers, *lists, *(pa.array([x], pa.binary()) for x in binary)], ["part", "start", "n", "checksum", "keys", "lengths", "words", "states", "offsets"])

        for batch in batches:
            for i in range(batch.num_rows):
                keys.append(batch.column("key").slice(i, 1))
                ids.append(np.frombuffer(batch.column("ids")[i].as_buffer(), f"<u{id_bytes}"))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, keys, ids, size = start + size, [], [], 0
        if ids:
            yield block()

    return run


def write(tokens: DataFrame, path: str, id_bytes: int = 4) -> None:
    """Write ``tokens(key, ids)`` to ``path``, ascending by key (null first); equal keys in any order.

    ``ids`` are as :func:`encode_texts` gives them with the same ``id_bytes``; two are enough for most vocabularies.
    """
    tokens = saved(tokens, "token-ids")
    counts = tokens.mapInArrow(_count(id_bytes), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = saved(counts, "token-counts")
    counts.write.parquet(f"{path}/frequencies")
    kind = tokens.schema["key"].dataType.simpleString()
    schema = f"part long, start long, n long, checksum long, keys array<{kind}>, lengths array<long>, words binary, states binary, offsets binary"
    ordered = tokens.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(_write_blocks(_table(counts), id_bytes), schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _read_blocks(table: rans.Frequencies):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                words, states, offsets = (row[c].as_buffer() for c in ("words", "states", "offsets"))
                if zlib.crc32(offsets, zlib.crc32(states, zlib.crc32(words))) != row["checksum"].as_py():
                    raise ValueError(f"damaged block {row['start'].as_py()} of part {row['part'].as_py()}")
                offsets = np.frombuffer(offsets, np.int64)
                states = np.frombuffer(states, np.uint64).reshape(len(offsets), -1)
                ids = rans.decode(rans.Block(row["n"].as_py(), np.frombuffer(words, "<u4"), states, offsets), table)
                length = row["lengths"].values.to_numpy()
                bound = np.concatenate([[0], np.cumsum(length)])
                values = [ids[a:b].tobytes() for a, b in zip(bound, bound[1:], strict=False)]
                columns = [pa.array(np.full(len(length), row["part"].as_py())), pa.array(row["start"].as_py() + bound[:-1]), row["keys"].values, pa.array(length), pa.array(values, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start", "key", "n_tokens", "ids"])

    return run


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids)`` for each document of the files; ``start`` counts the ids of all before it."""
    blocks = spark.read.parquet(f"{path}/blocks")
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    # One row for each task that wrote blocks.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    found = blocks.mapInArrow(_read_blocks(table), f"part long, start long, key {kind}, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select("key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def checksum(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each binary value."""
    return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())
