"""Shared passages planted in made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedwork.llm import passages


def test_planted_passages(spark):
    rng = random.Random(6)
    fresh = lambda n: [rng.choice("bcdfgk") + rng.choice("aeiou") + str(rng.randrange(500)) for _ in range(n)]
    shared, short = fresh(60), fresh(30)
    changed = list(shared)
    changed[20], changed[41:42] = "other", []
    texts = {
        1: [*fresh(100), *shared, *fresh(80)],
        2: [*fresh(10), *shared, *fresh(300)],
        3: [*fresh(70), *changed],
        4: [*fresh(90), *short, *fresh(90)],
        5: [*fresh(40), *short, *fresh(90)],
        6: ["echo", "box"] * 300,
        7: [*fresh(20), *["echo", "box"] * 200],
        8: fresh(5), 9: [],
        10: fresh(30_000),
    }
    texts[11] = texts[10][20_000:20_100]
    rows = [(i, " ".join(w), "a", 7, 3) for i, w in texts.items()] + [(12, None, None, None, None), (None, " ".join(texts[1]), "b", 1, 1), (13, "", None, 0, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string, n_chars int, start int")
    documents = documents.withColumns({"cut_id": F.lit(1), "cuts": F.lit("x"), "document": F.lit(2.0)})
    found = passages.shared_passages(spark, documents).collect()
    spans = {(r["doc_id"], r["source_id"]): (r["start"], r["end"]) for r in found if r["doc_id"] != 7}
    assert spans == {(2, 1): (10, 70), (3, 1): (70, 129), (11, 10): (0, 100)}
    runs = [r for r in found if r["doc_id"] == 7]
    assert min(r["start"] for r in runs) == 20 and max(r["end"] for r in runs) == 420

    left = {r["doc_id"]: r for r in passages.without_passages(spark, documents).collect()}
    assert set(left) == {*texts, 12, 13, None} - {11}
    assert left[2]["text"].split() == texts[2][:10] + texts[2][70:]
    assert left[2]["n_chars"] == len(left[2]["text"]) and left[2]["words"] == "a"
    assert left[5]["text"] == " ".join(texts[5]) and left[5]["n_chars"] == 7
    assert passages.shared_passages(spark, documents.limit(0)).count() == 0
    assert passages.without_passages(spark, documents.limit(0)).count() == 0


def test_documents_meet_their_cuts_once(spark):
    """One join, and a row without text that repeats the id of one with cuts stays."""
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, 1), (2, "one " + words, 2), (2, None, 3), (3, "other", 4)]
    left = passages.without_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"))
    assert sorted(tuple(r) for r in left.select("doc_id", F.trim("text"), "n_chars").collect() if r[1]) == [(1, words, 1), (2, "one", 4), (3, "other", 4)]
    assert left.filter("text is null").collect() == [(2, None, 3)]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_passage_of_parts_known_from_others(spark):
    """Two lines that earlier texts have one by one, repeated together."""
    rng = random.Random(8)
    fresh = lambda n: [f"{rng.choice('bcdfgk')}{rng.randrange(10**6)}" for _ in range(n)]
    a, b = fresh(30), fresh(30)
    texts = [[*fresh(40), *a, *fresh(20)], [*b, *fresh(50)], [*fresh(15), *a, *b, *fresh(9)], [*fresh(25), *a, *b, *fresh(30)]]
    documents = spark.createDataFrame([(i + 1, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(spark, documents).collect()
    assert [tuple(r) for r in found] == [(4, 25, 85, 3, 15, 75, 60)]


def test_changed_passage_whose_parts_come_first_elsewhere(spark):
    """A changed passage is found in the one text that has it whole, though each of
    its parts comes first in others, and though many texts share one of them."""
    rng = random.Random(10)
    fresh = lambda n: [f"{rng.choice('bcdfgk')}{rng.randrange(10**6)}" for _ in range(n)]
    parts = [fresh(22) for _ in range(4)]
    whole = sum(parts, [])
    changed, shorter = list(whole), list(whole)
    changed[33], changed[60], shorter[40:42] = "other", "another", []
    texts = [[*fresh(30), *part, *fresh(30)] for part in parts] + [[*fresh(9), *parts[1], *fresh(60)] for _ in range(50)]
    texts += [[*fresh(25), *whole, *fresh(40)], [*fresh(12), *changed, *fresh(20)], [*fresh(70), *parts[1], *fresh(5)], [*fresh(31), *shorter[:70], *fresh(8)]]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(spark, documents).collect()
    assert {r["doc_id"] for r in found} == {55, 57}
    assert [(r["source_id"], r["start"], r["end"], r["source_start"], r["equal_words"]) for r in found if r["doc_id"] == 55] == [(54, 12, 100, 25, 86)]
    assert (31, 101) in {(r["start"], r["end"]) for r in found if r["doc_id"] == 57}


def test_every_repeated_run_is_found(spark):
    """All runs of 50 words that an earlier text has, by brute force, lie in a
    reported passage, and reported passages are alike."""
    rng = random.Random(9)
    common = [f"w{i}" for i in range(30)]
    fresh = lambda n: rng.choices(common, k=n) if rng.random() < 0.3 else [f"{rng.choice('bcdfgk')}{rng.randrange(10**6)}" for _ in range(n)]
    pieces = [fresh(rng.choice([20, 30, 49, 50, 51, 70, 200])) for _ in range(40)] + [["ka", "lo", "mi"] * 40, ["ka"] * 130, fresh(60) + ["ka", "lo", "mi"] * 30 + fresh(20)]
    texts = [[w for _ in range(rng.randint(1, 6)) for w in (rng.choice(pieces) if rng.random() < 0.6 else fresh(rng.randint(1, 90)))] for _ in range(250)]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(spark, documents).collect()
    spans = {}
    for r in found:
        spans.setdefault(r["doc_id"], []).append((r["start"], r["end"]))
        assert r["source_id"] < r["doc_id"] and r["end"] - r["start"] >= 50 and r["equal_words"] >= 0.8 * (r["end"] - r["start"])
    first, missed, repeated = {}, [], 0
    for i, words in enumerate(texts):
        runs = [" ".join(words[k : k + 50]) for k in range(len(words) - 49)]
        for k, run in enumerate(runs):
            if first.setdefault(run, i) < i:
                repeated += 1
                if not all(any(a <= p < b for a, b in spans.get(i, [])) for p in range(k, k + 50)):
                    missed.append((i, k))
    assert repeated > 5000 and not missed
