"""Counts against plain Python, and the plan's freedom from Python functions."""

from __future__ import annotations

import os
import re
from collections import Counter

from vitrine.llm import quality, queries


def slow(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts(spark, data_dir):
    real = [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001/documents.parquet")).collect()]
    # Made-up odd texts, then real ones.
    texts = [None, "", "\n \n", "a", "x " * 9, "x " * 8, "a b c d e f g h\n" * 3, " a\na\n\na \x1cé 🙂 # **", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8 9", "w " * 20000, *real]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    rows = quality.measured(docs).select("doc_id", "quality.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: slow(t) for i, t in enumerate(texts)}


def test_verdicts_follow_the_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = queries.quality_verdicts(spark, folder).filter("not base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    good = rows.filter("quality = 1").selectExpr("avg(cast(kept as int))").first()[0]
    bad = rows.filter("quality = 0").selectExpr("avg(cast(kept as int))").first()[0]
    assert good > 0.98
    assert bad < 0.4


def test_no_python_in_the_plan(spark, data_dir):
    plan = queries.quality_verdicts(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Arrow" not in plan
    assert "Exchange" not in plan
