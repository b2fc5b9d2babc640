"""Ranked documents equal those of scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from vitrine.llm import ranked_search


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(ranked_search.TERM, lower)


def brute_force(docs, items, k):
    counts = [(key, Counter(_terms(text))) for key, text in docs]
    held = [(key, c, sum(c.values())) for key, c in counts if c]
    total, df = sum(n for _, _, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c, n in held:
            m = 50 + 50 * n * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) & c.keys()), key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], start=1)]
    return sorted(out)


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in ranked_search.search(ranked_search.build_index(docs), items, k).collect())


@pytest.mark.parametrize("blocks", ["one", "many"])
def test_random_texts_with_ties(spark, monkeypatch, blocks):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    if blocks == "many":
        monkeypatch.setattr(ranked_search, "PIECE_BYTES", 2000)
        monkeypatch.setattr(ranked_search, "QUERY_ITEMS", 2)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Ab", "aB", "x1"]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.choice([0, 1, 5, 30])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(2000, None), (2001, "... !"), (2002, "ab " * 30000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(20)] + [(20, None), (21, ""), (22, "unheard of"), (23, docs[7][1]), (24, "AB-ab x1")]
    assert found(spark, docs, items, 5) == brute_force(docs, items, 5)


def test_repeated_and_missing_keys(spark):
    docs = [(1, "red fox"), (1, "red red fox"), (None, "red fox"), (2, "hen")]
    assert [r[2] for r in found(spark, docs, [(1, "red")], 5)] == [1, 1, None]
    assert len(found(spark, docs, [(1, "red"), (1, "red")], 5)) == 6


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 5) == []
    assert found(spark, [(1, None)], [(1, "a")], 5) == []
    assert found(spark, [(1, "a")], [], 5) == []


def test_few_index_blocks_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 100)
    docs = spark.createDataFrame([(i, f"word{i} " * 10) for i in range(60)], "doc_id long, text string").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in ranked_search.build_index(docs).blocks.inputFiles()]
    held = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(held) > 20
    assert max(held) <= ranked_search.HELD_BLOCKS
