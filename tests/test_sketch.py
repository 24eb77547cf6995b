"""The mergeable heavy-hitter table against exact counts on skewed streams."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pleito.streaming import sketch


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merged_table_bounds(spark, seed):
    rng = random.Random(seed)
    # Made-up stream: one hot case with a third of the rows, a few warm ones, a long tail.
    cases = ["hot"] * 300 + [f"warm{i}" for i in range(5) for _ in range(40)] + \
        [f"tail{rng.randrange(400)}" for _ in range(500)]
    rng.shuffle(cases)
    k = 9
    prev = None
    for start in range(0, len(cases), 170):
        batch = spark.createDataFrame([(c,) for c in cases[start:start + 170]], "id_processo string")
        prev = spark.createDataFrame(sketch.merge_batch(spark, prev, batch, k).collect(),
                                     sketch.SUMMARY_SCHEMA)
    rows = prev.collect()
    n = len(cases)
    meta = [r for r in rows if r.id_processo is None][0]
    assert meta._n == n and meta._d <= n / (k + 1)
    table = {r.id_processo: r.c for r in rows if r.id_processo is not None}
    assert len(table) <= k
    true = Counter(cases)
    for case, f in true.items():
        c = table.get(case, 0)
        assert c <= f <= c + meta._d
    reported = {r.id_processo for r in sketch.report(prev, 0.2).collect()}
    assert "hot" in reported
