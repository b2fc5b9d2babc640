"""Texts to SentencePiece ids and back, by a table of distinct chunks.

Where no piece of a model crosses a white space marker, a text falls into chunks, each a
run of spaces and the word after it, whose ids don't depend on their surroundings.
A task segments each distinct chunk once, keeps its ids, and joins them back by position.
Models for which that doesn't hold (see :func:`_chunked`) encode whole texts, with the same results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from vitrine.llm.words import pieces

MARKER = "▁"
PIECE_BYTES = 4 << 20
# Chunks whose ids a task keeps.
KEPT_CHUNKS = 1 << 20


def _chunked(model: sentencepiece_model_pb2.ModelProto) -> bool:
    """Whether chunks can be segmented apart: a BPE model that takes text as it is, without a piece across a marker."""
    text = model.normalizer_spec
    plain = text.add_dummy_prefix and text.escape_whitespaces and not (text.remove_extra_whitespaces or text.precompiled_charsmap or text.normalization_rule_tsv)
    own = {model.SentencePiece.NORMAL, model.SentencePiece.BYTE, model.SentencePiece.CONTROL, model.SentencePiece.UNKNOWN}
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    return (
        model.trainer_spec.model_type == model.trainer_spec.BPE
        and plain
        and not model.trainer_spec.treat_whitespace_as_suffix
        and all(p.type in own and not crossing.search(p.piece) for p in model.pieces)
    )


class ChunkTable:
    """Ids of distinct chunks, in the order of their first appearance."""

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        as_is = sentencepiece_model_pb2.ModelProto()
        as_is.CopyFrom(model)
        as_is.normalizer_spec.add_dummy_prefix = False
        self.processor = SentencePieceProcessor(model_proto=as_is.SerializeToString())
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def places(self, chunks: list[str]) -> np.ndarray:
        """The place of each of these distinct chunks in the table; new ones are segmented and added."""
        if len(self.place) > KEPT_CHUNKS:
            self._forget()
        new = [c for c in chunks if c not in self.place]
        if new:
            found = self.processor.encode(new, num_threads=1)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.size = np.concatenate([self.size, np.fromiter(map(len, found), np.int64, len(found))])
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        return np.fromiter(map(self.place.__getitem__, chunks), np.int64, len(chunks))


def _chunks(texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All chunks of the texts as positions in a list of distinct ones, and the number of each text's first chunk."""
    texts = pc.replace_substring(texts, MARKER, " ")
    # The library puts a space before each text but an empty one.
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
    _, offsets, content = texts.buffers()
    bound = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8)[bound[0] : bound[-1]] if bound[-1] > bound[0] else np.zeros(0, np.uint8)
    bound = bound - bound[0]
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[bound[:-1][np.diff(bound) > 0]] = True
    start = np.flatnonzero(begins)
    edges = np.append(start, len(data)).astype(np.int64)
    every = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return every.dictionary_encode(), np.searchsorted(start, bound)


def _joined(table: ChunkTable, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids end."""
    chunks, first = _chunks(texts)
    at = table.places(chunks.dictionary.to_pylist())[chunks.indices.to_numpy()]
    size = table.size[at]
    begin = (np.cumsum(table.size) - table.size)[at]
    stop = np.concatenate([[0], np.cumsum(size)])
    return table.ids[np.repeat(begin - stop[:-1], size) + np.arange(stop[-1])], stop[first[1:]]


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` for each row of ``docs``, with the model's begin and end ids around each text.

    ``ids`` are little-endian unsigned 32-bit numbers, equal to the library's own for the
    whole text.  A null text counts as empty; rows with equal or null keys each stay.
    """
    with open(model_file, "rb") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        whole = SentencePieceProcessor(model_proto=definition)
        table = ChunkTable(model) if _chunked(model) else None
        for piece in pieces(batches, "text", PIECE_BYTES):
            texts = piece.column("text").fill_null("").cast(pa.large_string())
            if table:
                ids, stop = _joined(table, texts)
            else:
                found = whole.encode(texts.to_pylist(), num_threads=1)
                ids, stop = np.fromiter((i for one in found for i in one), np.uint32), np.cumsum([len(one) for one in found])
            n = np.arange(len(stop))
            out = np.full(len(ids) + 2 * len(n), whole.eos_id(), "<u4")
            begin = np.concatenate([[0], stop[:-1]]) + 2 * n
            out[begin] = whole.bos_id()
            inside = np.ones(len(out), bool)
            inside[begin] = inside[stop + 2 * n + 1] = False
            out[inside] = ids
            edges = np.append(begin, len(out)).astype(np.int64) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(edges), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays([piece.column("key"), binary.cast(pa.binary())], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary")


def decode_texts(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens(key, ids)``, as :func:`encode_texts` gives them, with the ``text`` that the library decodes from ``ids``."""
    with open(model_file, "rb") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = SentencePieceProcessor(model_proto=definition)
        for piece in pieces(batches, "ids", PIECE_BYTES):
            ids = [np.frombuffer(x.as_buffer(), "<u4").tolist() for x in piece.column("ids")]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(whole.decode(ids, num_threads=1), pa.string())], ["key", "ids", "text"])

    rows = tokens.select("key", "ids")
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, text string")
