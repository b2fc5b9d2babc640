"""Coded ids come back unchanged, and equal the tokenizer's own output for whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import rans, token_files
from vitrine.llm.queries import END_ID, tokenizer_file


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5000), st.integers(0, 400_000), st.integers(0, 10))
def test_round_trip(alphabet, n, seed):
    rng = np.random.default_rng(seed)
    symbols = np.minimum(rng.zipf(1.3, n) - 1, alphabet - 1)
    table = rans.Frequencies.of(np.bincount(symbols, minlength=1))
    assert (rans.decode(rans.encode(symbols, table), table) == symbols).all()


def test_size_is_near_the_entropy():
    symbols = np.random.default_rng(0).geometric(0.1, 1 << 20)
    counts = np.bincount(symbols)
    share = counts[counts > 0] / counts.sum()
    coded = rans.encode(symbols, rans.Frequencies.of(counts))
    size = coded.words.nbytes + coded.states.nbytes + coded.offsets.nbytes
    assert size * 8 < 1.06 * len(symbols) * -(share * np.log2(share)).sum()


def test_files_hold_the_tokenizers_ids(spark, data_dir, work):
    texts = [None, "", " \n", "It's <|endoftext|> á b  c\x1cd", "́x ΑΣ ΣΑΣ İ 12'll ###", "long" * 5000, "a b " * 3000]
    real = [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001/documents.parquet")).collect()]
    rows = list(enumerate(texts + real, start=3))
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(4)
    token_files.write(token_files.encode_texts(docs, tokenizer_file(), END_ID), f"{work}/ids")
    got = {r.key: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(spark, f"{work}/ids").collect()}
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file()), 0, {}
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        expected[key] = (start, len(ids), ids)
        start += len(ids)
    assert got == expected


# Capitals with accents that compose with them or with their small letters only, and special tokens in any case.
PARTS = st.sampled_from([*"aJTWYHIXé '<|>", "\u030a", "\u030c", "\u0308", "\u0331", "\u0307", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "ß", "Σ"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=8).map("".join), max_size=5))
def test_ids_do_not_depend_on_neighbours(texts):
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    ids, size = token_files._token_ids(encoder, pa.array(texts, pa.string()), END_ID)
    found = [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] if texts else []
    assert found == [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, END_ID] for t in texts]


def test_too_large_ids_fail(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    with pytest.raises(Exception, match="needs more than 1 bytes"):
        token_files.encode_texts(docs, tokenizer_file(), END_ID, id_bytes=1).collect()


def test_damage_is_found(spark, work):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    token_files.write(token_files.encode_texts(docs, tokenizer_file(), END_ID), f"{work}/ids")
    # Deliberately damaged for the test: a checksum that doesn't fit.
    blocks = spark.read.parquet(f"{work}/ids/blocks").withColumn("checksum", F.lit(1).cast("long"))
    blocks.write.parquet(f"{work}/damaged/blocks")
    spark.read.parquet(f"{work}/ids/frequencies").write.parquet(f"{work}/damaged/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read(spark, f"{work}/damaged").collect()


def test_empty_table(spark, work):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write(token_files.encode_texts(docs, tokenizer_file(), END_ID), f"{work}/ids")
    assert token_files.read(spark, f"{work}/ids").count() == 0
