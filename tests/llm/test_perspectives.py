"""Every participant's view of a dialogue."""

from __future__ import annotations

import random

from vitrine.llm.perspectives import rotated


HEADERS = {True: "<|assistant|>\n", False: "<|user {}|>\n"}


def brute_force(turns):
    """``{(dialogue, participant): (text, trained pieces)}`` for dialogues in one part."""
    out = {}
    for conv, _, _, _ in turns:
        said = sorted((r for r in turns if r[0] == conv), key=lambda r: (r[1] is not None, r[1], r[2] or "unknown", r[3] or ""))
        for who in {r[2] or "unknown" for r in said}:
            lines = [(HEADERS[name == who].format(name), f"{text or ''}<|end|>\n", name == who) for _, _, name, text in ((c, t, s or "unknown", x) for c, t, s, x in said)]
            out[conv, who] = ("".join(a + b for a, b, _ in lines), [b for _, b, own in lines if own])
    return out


def _rotated(spark, turns, **options):
    return rotated(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string").repartition(4), **options).collect()


def test_dialogues_stay_whole(spark):
    # Made-up dialogues; turn numbers may have gaps, be times, or be missing.
    rng = random.Random(2)
    turns = [(1, 2, "Bo", "two"), (1, 1, "Ann", "one"), (1, 3, None, None), (1, 70, "Ann", "late"), (1, 1_700_000_000_000, "Bo", "later"), (2, None, "a", ""), (2, None, "a", ""), (None, 4, "x", "y"), (None, -4, "z", "w")]
    turns += [(rng.randrange(3, 9), rng.choice([None, *range(0, 3000, 100)]), rng.choice("ABC"), rng.choice(["yes", "no", "why?"])) for _ in range(200)]
    rows = _rotated(spark, turns)
    assert {r.part for r in rows} == {0}
    assert {(r.conv_id, r.perspective): (r.text, [s.text for s in r.segments if s.train]) for r in rows} == brute_force(turns)
    assert all("".join(s.text for s in r.segments) == r.text for r in rows)


def test_names_lose_delimiters(spark):
    assert _rotated(spark, [(2, None, "a<b|>", "")])[0].perspective == "a b  "


def test_long_dialogues_fall_into_bounded_parts(spark):
    # Made-up turns: many without a number, many copies of one, and long ones.
    turns = [(1, None, "Ann", f"{i:04}") for i in range(700)] + [(1, 5, "Bo", "same")] * 500 + [(1, 6, "Bo", f"{i:02}" + "x" * 300_000) for i in range(30)] + [(1, 5000, "Bo", "end")]
    rows = _rotated(spark, turns, part_turns=50)
    assert max(len(r.segments) for r in rows) <= 2 * 50
    assert max(len(r.text) for r in rows) < 50 * (1 << 13) + 400_000
    for who in ("Ann", "Bo"):
        parts = sorted((r.part, r.segments) for r in rows if r.perspective == who)
        assert len({part for part, _ in parts}) == len(parts) > 16
        assert [s.text for _, segments in parts for s in segments[1::2]] == [f"{t}<|end|>\n" for _, _, _, t in turns]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert rotated(empty).count() == 0
