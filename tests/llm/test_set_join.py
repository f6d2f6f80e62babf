"""The prefix-tree join against comparing all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedwork.llm import set_join
from feedwork.llm.scratch import Scratch


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5)])
def test_join_alike(spark, monkeypatch, percent, width):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 7)
    rng, texts = random.Random(4), []
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("xyz") + str(rng.randrange(9))
    for size in [3, 8, 12, 15, 20, 30, 60, 61, 100, 300, 500]:
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base if rng.random() < 0.6 else texts[-1].split())
            for _ in range(rng.randint(0, max(1, size // 40)) if copy else 0):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[rng.randint(0, 2) :]))
    texts += [None, "", " \t", "one", "ONE", "one two", "one  two", "same " * 4000, "same " * 90]
    rows = [(3 * i + 1, t, "n", 2.0) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (1, texts[0], None, None)]
    found = {r["doc_id"]: r for r in set_join.join_alike(spark, spark.createDataFrame(rows, "doc_id long, text string, family string, class double"), width, percent).collect()}
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low = min(group[i], group[j])
                    group = [low if g in (group[i], group[j]) else g for g in group]
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {3 * i + 1: (len(s), 3 * group[i] + 1) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) / 2


def test_an_id_with_two_texts_links_the_copies_of_both(spark):
    one, two, other = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, one), (5, two), (3, one), (7, two), (6, other), (8, two + " more"), (9, None), (9, other)]
    found = set_join.join_alike(spark, spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {3: 3, 5: 3, 7: 3, 8: 3, 6: 6, 9: 6}


def test_keys_are_one_row_for_each_set(spark):
    """However many keys a set shares, joins by its id see it once."""
    sets = spark.createDataFrame([(1, 1, [5, 6, 7]), (2, 1, [5, 6, 8]), (3, 2, [6, 7, 9]), (4, 1, [10])], "doc_id long, needed int, low array<long>")
    found = set_join.rare_keys(Scratch(spark, "test"), sets)
    assert {r["doc_id"]: r["keys"] for r in found.collect()} == {1: [5, 7, 6], 2: [5, 6], 3: [7]}
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "node long, component long")
    apart = set_join.still_apart(found, components)
    assert sorted(tuple(r) for r in apart.collect()) == [(1, [7]), (3, [7])]


def test_trees_find_every_pair():
    rng = np.random.default_rng(1)
    for _ in range(40):
        sets = [np.unique(rng.integers(0, 30, rng.integers(1, 25))).astype(np.uint64) for _ in range(20)]
        a, b = set_join.alike_in_trees(sets[:12], sets[8:], 60)
        alike = {(i, j) for i, x in enumerate(sets[:12]) for j, y in enumerate(sets[8:]) if 100 * len(np.intersect1d(x, y)) >= 60 * len(np.union1d(x, y))}
        assert sorted(zip(a.tolist(), b.tolist())) == sorted(alike)


@pytest.mark.parametrize("percent", [70, 80, 90])
@pytest.mark.parametrize("paired", [False, True])
def test_alike_sets_share_keys(percent, paired):
    rng = np.random.default_rng(2)
    alike = 0
    for _ in range(4000):
        size = int(rng.integers(1, 90))
        pool = np.unique(rng.integers(0, 1 << 62, 2 * size).astype(np.uint64))
        if rng.random() < 0.5:  # the lowest shingles are those that differ
            pool = np.roll(pool, -int(rng.integers(0, 9)))
        lost, added = rng.integers(0, size // 4 + 1, 2)
        a, b = np.sort(pool[lost : size]), np.sort(np.concatenate([pool[: lost // 2], pool[lost : size], pool[size : size + added]]))
        common = len(np.intersect1d(a, b))
        if len(a) and not np.array_equal(a, b) and 100 * common >= percent * len(np.union1d(a, b)):
            (x, n), (y, m) = (set_join.low_keys(s, percent, paired) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= max(n, m)
            alike += 1
    assert alike > 300


def test_empty_table(spark):
    assert set_join.join_alike(spark, spark.createDataFrame([], "doc_id long, text string"), 3, 90).count() == 0


def test_refuses_likeness_it_cannot_find(spark):
    with pytest.raises(ValueError, match="percent is 69"):
        set_join.join_alike(spark, spark.createDataFrame([], "doc_id long, text string"), 3, 69)
