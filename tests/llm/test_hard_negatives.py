"""Mined negatives against a brute-force version, on vectors made up for the test."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from feedwork.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string, anchor int"


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, anchor, label in rows:
        if not is_anchor(i):
            continue
        near = sorted((-sum(a * b for a, b in zip(anchor, v)), j, of) for j, v, of in rows)
        for score, j, _ in [n for n in near if n[2] == label and n[1] != i][:5]:
            fits = [n for n in near if n[2] != label and 30 * -score <= 100 * -n[0] <= 90 * -score]
            found += [(i, j, rank + 1, k, -score, -s) for rank, (s, k, _) in enumerate(fits[:10])]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 3) for i, v, label in rows], SCHEMA)


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + rng.normal(size=6) * 0.4).tolist(), int(rng.integers(3))) for i in range(1500)]
    rows += [(2000 + i, rows[3][1], i % 2) for i in range(300)]  # very many equal vectors
    rows += [(3000, None, 1), (3010, [1.0] * 6, None), (None, [1.0] * 6, 1), (3020, [1.0, None] * 3, 1), (3030, [float("nan")] * 6, 1),
             (3040, [float("inf")] * 6, 1), (3050, [1.0], 1), (3060, [], 1), (3070, [0.0] * 6, 7), (3080, [0.0] * 6, 2)]
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 5000
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 100)
    got = hard_negatives.mine_hard_negatives(spark, table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_zone_maps_leave_blocks_out():
    """Blocks whose scores can't reach a range aren't compared with it."""
    rng = np.random.default_rng(6)
    vectors = rng.integers(-50, 50, size=(200, 6)).astype(float)
    asked = hard_negatives.Search(vectors[:20], np.arange(20), np.zeros(20), np.full(20, 4000.0), np.full(20, 6000.0), False, 10)
    skipped = 0
    for start in range(0, 200, 5):
        block = vectors[start : start + 5]
        reached = asked.reaching(slice(0, 20), block.min(axis=0), block.max(axis=0), asked.low)
        scores = vectors[:20] @ block.T
        assert not (((scores >= 4000) & (scores <= 6000)).any(axis=1) & ~reached).any()
        skipped += (~reached).sum()
    assert skipped > 50


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        place = hard_negatives.along_curve(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (0, [1.0, 0.0], 1)]
    got = hard_negatives.mine_hard_negatives(spark, table(spark, rows), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_hard_negatives(spark, table(spark, rows[:2]), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, table(spark, []), F.col("vec_id") == 0).count() == 0
