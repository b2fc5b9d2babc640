"""Removed passages against a search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from vitrine.llm import repeats
from vitrine.llm.words import hashes, split


def slow(texts: dict, window: int) -> dict:
    words = {k: (t or "").replace("\t", " ").replace("\n", " ").split(" ") for k, t in texts.items()}
    words = {k: [w for w in ws if w] for k, ws in words.items()}
    count = Counter(tuple(ws[i : i + window]) for ws in words.values() for i in range(len(ws) - window + 1))
    out = {}
    for k, ws in words.items():
        gone = {j for i in range(len(ws) - window + 1) if count[tuple(ws[i : i + window])] > 1 for j in range(i, i + window)}
        out[k] = (len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats.pieces, "__defaults__", (3000,))  # many shards
    rng = random.Random(4)
    # Made-up texts that share passages of various lengths, some within one text.
    passages = [" ".join(rng.choices("abcdefgh", k=k)) for k in (34, 35, 36, 80)]
    texts = {0: None, 1: "", 2: " \n ", 3: "z " * 100, 4: "É\x1cß x"}
    for i in range(5, 60):
        parts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9)}" for _ in range(rng.randrange(60))) for _ in range(3)]
        texts[i] = parts[0] + "\n" + rng.choice([*passages, ""]) + "  " + parts[1] + " " + rng.choice(passages) + "\t" + parts[2]
    texts[60] = texts[10]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, shard string").repartition(3)
    for window, group in ((35, 1 << 21), (35, 100), (8, 400), (1, 400)):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs, window, group_names=group).collect()}
        assert got == slow(texts, window), (window, group)


def same_hash() -> tuple[str, str]:
    """Two different words of 16 letters and signs with equal hashes."""
    signs = range(0x21, 0x7F)
    pairs = {a ^ b: (a, b) for a in signs for b in signs}
    begins = [f"{i:08}" for i in range(2000)]
    state = hashes(split(pa.array([x + "\0" * 8 for x in begins])))
    # Undo the last mixing step, so that the difference of two states can be put into the letters.
    for i in range(1, len(begins)):
        first, second = (int(unmixed(state[k])) for k in (0, i))
        difference = (first ^ second).to_bytes(8, "little")
        if all(x in pairs for x in difference):
            ends = zip(*(pairs[x] for x in difference), strict=True)
            a, b = (bytes(x).decode() for x in ends)
            return begins[0] + a, begins[i] + b
    raise AssertionError("no pair found")


def unmixed(h: np.uint64) -> int:
    h, full = int(h), (1 << 64) - 1
    h ^= h >> 32
    h = h * pow(0xBF58476D1CE4E5B9, -1, 1 << 64) & full
    h ^= (h >> 29) ^ (h >> 58)
    h = h * pow(0xD6E8FEB86659FD93, -1, 1 << 64) & full
    return h ^ (h >> 32)


def test_equal_hashes_of_different_words(spark):
    one, other = same_hash()
    assert one != other and len(set(hashes(split(pa.array([one, other]))).tolist())) == 1
    # Made-up texts; the first two differ in one word, and share only what follows it with the third.
    rest = [f"w{i}" for i in range(50)]
    texts = {1: " ".join([*rest[:20], one, *rest[20:40]]), 2: " ".join([*rest[:20], other, *rest[20:40]]), 3: " ".join(["x", one, *rest]), 4: " ".join(["y", other, *rest])}
    docs = spark.createDataFrame(texts.items(), "doc_id long, text string").repartition(4)
    for window in (35, 8):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs, window).collect()}
        assert got == slow(texts, window), window


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [(r.n_removed, r.kept) for r in repeats.without_repeats(twice).collect()] == [(40, "")] * 2
