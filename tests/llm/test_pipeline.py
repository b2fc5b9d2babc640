"""The pipeline keeps clean documents, and every stage copes with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from vitrine.llm.work import saved

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_to_the_end(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, left, folder)
        assert out.columns == docs.columns
        assert out.count() > 0.5 * left.count()
        left = out
    rows = corpus_pipeline.STAGES[-1][1](spark, left, folder).collect()
    assert len(rows) == left.count()
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)


def _words(seed: int, n: int = 60) -> str:
    """A made-up text of its own."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdegiklmnorstu", k=rng.randrange(3, 9))) for _ in range(n))


def test_stages_keep_the_right_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    passage = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if len(r.text.split()) > 20)
    a, b, c, d, e = (_words(i, 400) for i in range(5))
    rows = [
        (5, a), (3, a + " end"), (None, a),  # near copies: the smallest id stays
        (None, b), (None, b),  # no ids: one stays
        (7, c), (7, d), (7, d),  # one id for two texts: both stay, once each
        (8, f"{e} {passage}"), (None, f"{_words(9)} {passage}"),  # parts of the benchmark, with an id and without
        (9, None), (10, ""),  # near copies without words
    ]
    # The documents' own score and key columns have nothing to do with the stages'.
    docs = spark.createDataFrame([(i, t, "en", f"s{k % 2}", k, 0.9, "x") for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long, score double, key string")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
    alone = stages["near-duplicates"](spark, docs, folder)
    assert alone.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in alone.collect()) == sorted((str(i), str(t)) for i, t in [rows[1], rows[3], rows[5], rows[6], rows[8], rows[9], rows[10]])
    left = stages["contamination"](spark, saved(alone, "test"), folder)
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == sorted((str(i), str(t)) for i, t in [rows[1], rows[3], rows[5], rows[6], rows[10]])
    mixed = stages["mixing"](spark, saved(left, "test"), folder)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= {rows[i][1] for i in (1, 3, 5, 6, 10)}


def test_mixing_takes_documents_without_ids(spark):
    docs = spark.createDataFrame([(None if i % 2 else 1, _words(i, 50), "ab"[i % 3 > 0]) for i in range(60)], "doc_id long, text string, source string")
    taken = Counter(r.text for r in dict(corpus_pipeline.STAGES)["mixing"](spark, docs, "").collect())
    assert len(taken) > 30 and max(taken.values()) <= 3
    assert 50 <= sum(taken.values()) <= 70


def test_stages_take_an_empty_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
