"""Ranked search against a plain version, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from feedwork.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(documents, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scored = []
        for (doc, held), size in zip(counts, sizes):
            m = 100 - 25 + (25 * size * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * held[t]) // (1000 * held[t] + 12 * m))
                        for t in terms(text) if held[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(found)


def made_up(rng, n):
    words = [a + b for a in "bcdfgklm" for b in ("a", "e", "ia", "ö", "9")]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda size: " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=size)) + "."
    return text, [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(n)]


def test_ranks_and_scores_equal_a_plain_version(spark, monkeypatch):
    text, documents = made_up(random.Random(3), 600)
    documents += [(1000 + i, documents[7][1]) for i in range(40)]  # ties, to be told apart by id
    documents += [(2000, None), (2001, ""), (2002, "-- !"), (None, documents[0][1]), (5, "ba-ba_BA ca,ca\nDA"), (3000, "ba " * 30_000)]
    queries = [(i, text(12)) for i in range(25)] + [(50, documents[7][1]), (51, None), (52, "zzz unknown"), (53, "")]
    given = spark.createDataFrame([(d, t, "x", 1) for d, t in documents], "doc_id long, text string, score string, rank int")
    asked = spark.createDataFrame([(i, t, 4) for i, t in queries], "item_id long, text string, doc_id long")
    want = plain_ranking(documents, queries, 20)
    assert len(want) > 400
    for block in (64, 1 << 15):
        monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", block)
        assert sorted(map(tuple, ranking.rank_documents(spark, given.repartition(3), asked).collect())) == want
    one_by_one = ranking.rank_documents(spark, given, asked.filter("item_id in (3, 50)"), query_bytes=1)
    assert sorted(map(tuple, one_by_one.collect())) == [r for r in want if r[0] in (3, 50)]


def test_accumulators_stop_without_changing_the_result():
    text, documents = made_up(random.Random(4), 2000)
    query = text(40)
    queries = ranking.parsed_queries([1], [query])
    hashes = lambda texts: [w.hashes[a:b].tolist() for w in ranking.word_slices(pa.array(texts), ranking.BETWEEN) for a, b in zip(w.rows, w.rows[1:])]
    held = [Counter(h) for h in hashes([t for _, t in documents])]
    rows = [[(i, c[h]) for i, h in enumerate(queries.vocabulary.tolist()) if c[h]] for c in held]
    ends = np.append(0, np.cumsum([len(r) for r in rows]))
    terms, counts = np.array([p for r in rows for p in r]).T
    frequency = np.bincount(terms, minlength=len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * 2000 + 2) / (2 * int(df) + 1))) for df in frequency])
    sizes = np.array([sum(c.values()) for c in held])
    block = ranking.block_of(np.arange(2000), sizes, ends, terms, counts, weights, 2000, int(sizes.sum()))
    (_, ids, scores), = block.best(queries, frequency, 3)
    assert [(1, i + 1, d, s) for i, (d, s) in enumerate(zip(ids.tolist(), scores.tolist()))] == plain_ranking(documents, [(1, query)], 3)
    order = np.argsort(frequency[queries.terms])
    met = block.accumulate(queries.terms[order], queries.repeats[order], 3, np.zeros(2000, np.int64))
    assert len(met) < 0.8 * len(np.unique(block.docs))


def test_odd_queries_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "red fox"), (2, "red red hen")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "fox"), (7, "hen"), (None, "red"), (8, "Fox HEN")], "item_id long, text string")
    found = sorted(map(tuple, ranking.rank_documents(spark, documents, asked).collect()))
    assert [r[:3] for r in found] == [(7, 1, 1), (7, 2, 2), (8, 1, 1), (8, 2, 2)]
    assert [r[3] for r in found[:2]] == [r[3] for r in found[2:]]
    assert ranking.rank_documents(spark, documents.limit(0), asked).count() == 0
    assert ranking.rank_documents(spark, documents, asked.limit(0)).count() == 0
