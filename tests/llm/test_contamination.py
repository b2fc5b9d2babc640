"""Passages found through the index against a search word by word."""

from __future__ import annotations

import random
import re

from vitrine.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def slow(text, items):
    words, hit, found = words_of(text), set(), set()
    for key, item in items:
        w = words_of(item)
        for i in range(max(1, len(w) - 9) if w else 0):
            part = w[i : i + 10]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(key))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = ["the", "of", "a", *[f"w{i}" for i in range(30)], "Été", "ß9"]
    # Made-up items, texts that quote them, and texts that quote them with a changed or a missing word.
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([25, 12, 10, 3, 1, 30])] + [(6, ""), (7, None), (8, "the the the the the the the the the the the")]
    items += [(9, items[0][1]), (10, "Quite, Unseen")]
    texts = [None, "", "?!"]
    for _ in range(60):
        filler = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(2)]
        quote = (items[rng.randrange(len(items))][1] or "").split()
        cut = rng.randrange(3)
        quote = quote if cut == 0 else quote[3:] if cut == 1 else quote[:5] + ["odd"] + quote[5:]
        texts.append(f"{filler[0]}. {', '.join(quote)} {filler[1]}")
    texts.append("the " * 500)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, keys int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: slow(t, items) for i, t in enumerate(texts)}
    for block in (contamination.BLOCK_WINDOWS, 7):  # in one block of windows, and in many
        parts = contamination.passages.__defaults__
        monkeypatch.setattr(contamination.passages, "__defaults__", (*parts[:3], block))
        index = contamination.build_index(docs)
        got = {r.key: (r.n_words, r.n_hit, sorted(r["items"])) for r in contamination.contaminated(index, bench).collect()}
        assert got == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 10


def test_proximity(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("five", "five so"), item.replace("five", "five so so so so"), "ten nine"]
    index = contamination.build_index(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = sorted((r.key, r.n_hit, r["items"], r.near_items) for r in contamination.contaminated(index, bench).collect())
    assert got == [(0, 10, ["1"], []), (1, 0, [], ["1"]), (2, 0, [], []), (3, 0, [], [])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    clean = contamination.contaminated(contamination.build_index(docs), none).collect()
    assert [(r.n_words, r.n_hit) for r in clean] == [(2, 0), (2, 0)]
    empty = contamination.build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert contamination.contaminated(empty, none).count() == 0
