"""Ids and decoded texts equal the library's own for whole texts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

import pyarrow as pa

from vitrine.llm import queries, sentence_pieces

ODD = ["", " ", "   ", "a  b ", "a\n\n b\tc\r\n", "▁a▁▁ b", "<s>x</s> <unk>", "　ﬁ é \u0000", "long" * 5000, "a b " * 3000, "word word \U0001f600"]


def _model() -> bytes:
    with open(queries.piece_model_file(), "rb") as f:
        return f.read()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab T▁\n\r0é中\U0001f600{};"), max_size=30), max_size=6))
def test_random_texts(texts):
    table = sentence_pieces.ChunkTable(ModelProto.FromString(_model()))
    ids, stop = sentence_pieces._joined(table, pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in np.split(ids, stop[:-1])][: len(texts)] == SentencePieceProcessor(model_proto=_model()).encode(texts)


def _check(spark, whole: SentencePieceProcessor, model_file: str) -> None:
    rows = [(None, "no key"), (1, None), (2, "copy"), (2, "copy"), *enumerate(ODD, start=3)]
    docs = spark.createDataFrame([(k, t, "extra", 1) for k, t in rows], "doc_id long, text string, ids string, key int").repartition(3)
    found = sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs, model_file), model_file).collect()
    expected = []
    for k, t in rows:
        ids = whole.encode(t or "", add_bos=True, add_eos=True)
        expected.append((str(k), ids, whole.decode(ids)))
    assert sorted((str(r.key), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == sorted(expected)


def test_odd_texts_and_keys(spark):
    _check(spark, SentencePieceProcessor(model_proto=_model()), queries.piece_model_file())


def test_models_that_need_whole_texts(spark, work):
    # Such a model drops extra spaces, so a chunk's ids depend on what surrounds it.
    model = ModelProto.FromString(_model())
    model.normalizer_spec.remove_extra_whitespaces = True
    assert not sentence_pieces._chunked(model)
    with open(f"{work}/whole.model", "wb") as f:
        f.write(model.SerializeToString())
    _check(spark, SentencePieceProcessor(model_file=f"{work}/whole.model"), f"{work}/whole.model")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs, queries.piece_model_file()), queries.piece_model_file()).collect() == []
