"""The grammar's matches clause by clause, and accuracy on texts that weren't learned from."""

from __future__ import annotations

import os

import pytest

from vitrine.llm import queries, toxicity
from vitrine.llm.toxicity import INSULT, NEGATION, OTHER, REPORT, TARGET, THREAT, matches


@pytest.mark.parametrize(
    ("clause", "kinds"),
    [
        ([OTHER, TARGET], []),
        ([INSULT], [0]),
        ([THREAT, OTHER, TARGET], [1 + 8]),
        ([TARGET, OTHER, NEGATION, OTHER, INSULT], [2 + 8]),
        ([REPORT, INSULT, OTHER, OTHER, OTHER, INSULT], [4, 0]),
        ([REPORT, NEGATION, THREAT], [1 + 2 + 4]),
        ([INSULT, INSULT, TARGET, INSULT], [0, 8, 8]),
        ([NEGATION, OTHER, OTHER, OTHER, OTHER, INSULT], [0]),
    ],
)
def test_matches(clause, kinds):
    assert matches(clause) == kinds


def test_given_grammar(spark):
    # Made-up sentences.
    texts = [None, "", "A fine day.", "You are an idiot!", "You are not an idiot.", "He said idiot, and left", "I will kill you", "idiot", "x " * 30000 + "you moron"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.Grammar.given()).collect()}
    assert {k for k, v in got.items() if v >= 0.5} == {3, 6, 8}
    assert got[0] == got[1] == got[2] < got[4] < got[3]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    count = {(r.toxic, r.predicted): r["count"] for r in rows}
    # About one label in fifty is wrong in this table, mostly on texts without any insult.
    assert count[1, 1] >= 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count[0, 0] >= 0.99 * (count[0, 0] + count.get((0, 1), 0))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn(docs, none).stems == {}
    assert toxicity.score(docs.limit(0), toxicity.Grammar.given()).count() == 0
    assert toxicity.learn(docs, none.union(spark.createDataFrame([(1, None)], none.schema))).stems == {}
