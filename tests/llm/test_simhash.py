"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from vitrine.llm import simhash
from vitrine.llm.components import components


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split()
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_groups(prints: dict) -> dict:
    name = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_groups_match_brute_force(spark):
    # Texts made up for the test: random words, copies, and copies with a changed word.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(12)]
    texts = [None, "", "  ", "one", "Two words", "two WORDS", "É é ß", *base, *base[:4], *(b.replace("w7 ", "x ", 1) + " tail" for b in base)]
    docs = spark.createDataFrame([(i + 5, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, root int")
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 5: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints)
    assert got == {k: (prints[k], groups[k]) for k in prints}
    assert len(set(groups.values())) < len(texts) - 6


def test_long_texts_count_past_one_byte(spark):
    text = " ".join(f"a{i % 977}" for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert simhash.fingerprints(docs).first().fingerprint & (1 << 64) - 1 == slow_fingerprint(text)


@pytest.mark.parametrize("spread", [3, 6, 12, 40])
def test_index_finds_every_group(spread):
    rng = random.Random(spread)
    values = {rng.getrandbits(spread) << 5 for _ in range(400)} | {0}
    values = np.array(sorted(values), np.uint64)
    values = values[np.argsort(simhash.gray_rank(values))]
    own = simhash.GrayIndex(values).groups(2)
    expected = slow_groups({i: int(v) for i, v in enumerate(values)})
    assert own.tolist() == [expected[i] for i in range(len(values))]


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash.near_duplicates(twice).collect()) == [3, 3, 3]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}
