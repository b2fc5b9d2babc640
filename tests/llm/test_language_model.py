"""Likelihoods against sums over all state paths, and counts against a plain word count."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import language_model as lm


def small_model() -> lm.Model:
    rng = np.random.default_rng(3)
    return lm.Model.of(rng.random(2), rng.random((2, 2)), 50 * rng.random((4, 2)), np.full(4, 0.25))


def test_forward_and_expected_counts_match_all_paths():
    model = small_model()
    texts = [[0, 1, 3], [2], [1, 1, 0, 2, 3]]
    symbols, first = np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)])
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    likelihood = []
    for text in texts:
        weight = {}
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(path))
            weight[path] = p * math.prod(model.emit[o, s] for o, s in zip(text, path, strict=True))
        total = sum(weight.values())
        likelihood.append(math.log(total))
        for path, p in weight.items():
            starts[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for o, s in zip(text, path, strict=True):
                emits[o, s] += p / total
    assert lm.log_likelihood(model, symbols, first) == pytest.approx(likelihood)
    for got, expected in zip(lm.expected_counts(model, symbols, first), (starts, moves, emits), strict=True):
        assert got == pytest.approx(expected)


@pytest.mark.parametrize("known", [3, 1 << 18])
def test_base_score(spark, monkeypatch, known):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    monkeypatch.setattr(lm, "SYMBOLS", min(known, 2))
    # Made-up texts; every third one is held out.
    texts = [None, "", "A a b", "a B c d", "new a\tb", "a b " * 300, "É é", "c c c new", "a b c"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    rows = {r.doc_id: r for r in lm.scores(docs, lambda key: key % 3 != 0, rounds=1).collect()}
    words = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i in words if i % 3 for w in words[i])
    total = sum(counts.values())
    for i, own in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(expected)
        assert math.isfinite(rows[i].score)


def test_hidden_states_help_on_unseen_texts(spark):
    # Two made-up languages; each text keeps to one.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'xy'[i % 2]}{k}" for k in rng.integers(0, 30, 60)) for i in range(200)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    unseen = lm.scores(docs, lambda key: key % 5 != 0).filter("doc_id % 5 = 0")
    gain = unseen.agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert gain[0] / gain[1] > 0.8 * math.log10(2)


def test_each_text_starts_once(monkeypatch):
    monkeypatch.setattr(lm, "STRETCH", 100)
    # Made-up texts of up to 300 symbols, of which the longer ones are read in stretches.
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 4, n).astype("<u2").tobytes() for n in rng.integers(1, 300, 200)]

    def sums(size: int) -> np.ndarray:
        parts = [pa.record_batch([pa.array(texts[i : i + size], pa.binary())], ["symbols"]) for i in range(0, len(texts), size)]
        out = np.zeros((8, 2))
        for found in (row for part in parts for row in lm._expect(small_model())(iter([part]))):
            out[found.column("symbol").to_numpy() + 4] += np.stack([found.column(f"s{k}").to_numpy() for k in range(2)], axis=1)
        return out

    assert sums(200)[3].sum() == pytest.approx(200)
    assert sums(200) == pytest.approx(sums(7))
    assert sums(200)[4:].sum() == pytest.approx(sum(map(len, texts)) / 2)


def test_training_reads_all_texts_until_it_settles(spark):
    # Made-up texts over three symbols; each keeps to two of them.
    rng = np.random.default_rng(7)
    made = [rng.choice([0, 1] if i % 3 else [1, 2], 40) for i in range(600)]
    texts = spark.createDataFrame([(bytearray(x.astype("<u2").tobytes()),) for x in made], "symbols binary").repartition(4)
    symbols, first = np.concatenate(made), np.arange(601) * 40
    n = np.bincount(symbols)
    words = lm.Vocabulary(len(symbols), 3, np.arange(3, dtype=np.uint64), n, np.arange(3), 3)
    # The start is the same whatever the texts are.
    assert np.array_equal(lm.train(texts, words, 2, 0).emit, lm.train(texts.limit(0), words, 2, 0).emit)
    model = lm.train(texts, words, 2)
    share = np.append(n, words.other_mass) / (n.sum() + words.other_mass)
    better = lm.Model.of(*lm.expected_counts(model, symbols, first), share)
    now, then = (lm.log_likelihood(m, symbols, first).sum() / len(symbols) for m in (model, better))
    assert then - now < lm.SETTLED
    assert now > -0.8  # two symbols a text, not three


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.scores(empty, lambda key: key > 0).count() == 0
