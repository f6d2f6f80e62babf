"""Vector links and neighbours against brute force, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwork.llm import neighbours, vector_links
from feedwork.llm.components import connected_components, merged_links
from feedwork.llm.scratch import Scratch

SCHEMA = "vec_id long, embedding array<float>, class long, links string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Random vectors, chains of near ones, equal ones, and unusable ones."""
    rng = np.random.default_rng(3)
    found = [rng.normal(size=12) for _ in range(300)]
    for _ in range(8):
        found.append(found[-1] + rng.normal(size=12) * 0.25)
    found += [found[5]] * 9 + [found[5] * 3, found[7] * 2]
    good = [(10 * i + 3, [float(np.float32(x)) for x in v], 0, "x") for i, v in enumerate(found)]
    odd = [None, [], [0.0] * 12, [NAN] * 12, [INF] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    return good, [(5000 + i, v, None, None) for i, v in enumerate(odd)]


def cosines(good):
    vectors = np.array([v for _, v, _, _ in good])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return units @ units.T


def test_link_vectors(spark, rows, monkeypatch):
    good, odd = rows
    monkeypatch.setattr(vector_links, "INTERVAL_ROWS", 20)
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark, spark.createDataFrame(good + odd, SCHEMA)).collect()}
    assert len(found) == len(good) + len(odd)
    near = cosines(good) >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(good))
    for _ in good:
        group = np.array([min([group[i], *group[near[i]]]) for i in range(len(good))])
    for i, (vec_id, *_) in enumerate(good):
        first = good[group[i]][0]
        assert tuple(found[vec_id]) == (vec_id, near[i].sum(), first, first == vec_id)
    assert all(tuple(found[i]) == (i, 0, i, True) for i, *_ in odd)
    assert near.sum() > 100


def test_nearest_vectors(spark, rows, monkeypatch):
    good, odd = rows
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 90)
    found = neighbours.nearest_vectors(spark, spark.createDataFrame(good + odd, SCHEMA), F.col("vec_id") % 2 == 1).collect()
    likeness, ids = cosines(good), np.array([g[0] for g in good])
    np.fill_diagonal(likeness, -9)
    hits = 0
    for i, vec_id in enumerate(ids):
        own = sorted((r for r in found if r["query_id"] == vec_id), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        scores = [r["score"] for r in own]
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(scores, [likeness[i, np.flatnonzero(ids == r["vec_id"])[0]] for r in own], atol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(ids[np.lexsort((ids, -likeness[i].round(12)))[:5]]))
    assert hits >= 0.95 * 5 * len(good)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_links.link_vectors(spark, empty).count() == 0
    assert neighbours.nearest_vectors(spark, empty, F.lit(True)).count() == 0


def test_connected_components(spark):
    rng = np.random.default_rng(5)
    path = rng.permutation(200)
    links = [*zip(path[:-1].tolist(), path[1:].tolist()), *((1000, int(x)) for x in range(1001, 1100)), (2000, 2000)]
    found = dict(connected_components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(200)} | {i: 1000 for i in range(1000, 1100)} | {2000: 2000}
    nodes, roots = merged_links(*np.array(links).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == found
