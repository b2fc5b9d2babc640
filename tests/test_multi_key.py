"""The tiled layout keeps every sale and lets a filter on any one key skip most blocks."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from vitrine import jobs
from vitrine.sinks.multi_key import TILE_KEYS


@pytest.fixture(scope="module")
def blocks(spark, data_dir):
    return jobs.fact_multi_key_layout(spark, os.path.join(data_dir, "sf0.001")).collect()


def test_rows_and_block_sizes(spark, data_dir, blocks):
    fact = jobs.build_fact_sales(spark, os.path.join(data_dir, "sf0.001")).select("sk_venda", *TILE_KEYS)
    assert sorted(tuple(r)[:4] for r in blocks) == sorted(tuple(r) for r in fact.collect())
    sizes = Counter(r.bloco for r in blocks)
    assert sorted(sizes) == list(range(len(sizes))) and len(sizes) >= 64
    assert max(sizes.values()) <= 1.5 * len(blocks) / len(sizes)


@pytest.mark.parametrize("key", TILE_KEYS)
def test_filters_skip_most_blocks(blocks, key):
    ranges = {}
    for r in blocks:
        low, high = ranges.get(r.bloco, (r[key], r[key]))
        ranges[r.bloco] = (min(low, r[key]), max(high, r[key]))
    values = {r[key] for r in blocks}
    read = sum(low <= v <= high for v in values for low, high in ranges.values())
    assert read / len(values) / len(ranges) < 0.3
