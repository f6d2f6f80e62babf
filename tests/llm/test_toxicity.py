"""The classifier on texts made up for the test: insults stand for toxicity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedwork.llm import toxicity


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    plain = [a + b + c for a in ("ba", "ke", "mo", "ti") for b in ("la", "ne", "ro", "su") for c in ("", "n", "s")]
    insults = {"en": ["duffer", "numpty"], "de": ["dummbatz", "dummling", "dummkopp"]}
    docs, labels = [], []
    for i in range(900):
        lang, toxic = rng.choice(["en", "de"]), i % 5 == 0
        words = rng.choices(plain, k=rng.randint(5, 80))
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults[lang]).upper() + ","
        docs.append((i, " ".join(words), lang, 0.5, None))
        labels.append((i, int(toxic), "x"))
    docs += [(1000, None, None, None, None), (1001, "", "en", None, None), (None, "bala " * 50_000, "xx", None, None), (5, "again", "en", None, None)]
    labels += [(1000, None, None), (None, 1, None), (77777, 1, None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, score double, toxic int")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = toxicity.score_toxicity(spark, documents, known, held).collect()
    assert len(found) == len(docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    fresh = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert len(fresh) > 200
    for column in ("predicted", "flagged"):
        assert sum(bool(r[column]) == (r["doc_id"] % 5 == 0) for r in fresh) >= 0.97 * len(fresh)
    assert not any(r["flagged"] for r in found if r["doc_id"] in (1000, 1001, None))
    nothing = toxicity.score_toxicity(spark, documents, known.limit(0), held).collect()
    assert len(nothing) == len(docs) and not any(r["flagged"] for r in nothing)
    assert toxicity.score_toxicity(spark, documents.limit(0), known, held).count() == 0


def test_labels_of_other_documents_change_nothing(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(["bala", "kene", "moro", "tisu"], k=20) + ["duffer"] * (i % 4 == 0))) for i in range(400)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    own = [(i, int(i % 4 == 0)) for i, _ in docs]
    others = [(i, i % 2) for i in range(10_000, 60_000)]
    scores = []
    for labels in (own, own + others):
        found = toxicity.score_toxicity(spark, documents, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 == 1)
        scores.append({r["doc_id"]: r["score"] for r in found.collect()})
    assert scores[0] == scores[1]
    assert all((score >= 0.7) == (i % 4 == 0) for i, score in scores[1].items())


def test_sample_is_bounded_in_bytes(spark):
    docs = [(i, "word " * 100 + ("duffer" if i % 2 else "")) for i in range(200)] + [(500, "duffer " * 100_000)]
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels, most_bytes=60_000)
    assert set(model.limits) == {None, "en"} or set(model.limits) == {None}


def test_every_labelled_text_counts(spark, monkeypatch):
    """Each word is in a few texts only, and no shard holds more than some of these."""
    monkeypatch.setattr(toxicity, "LEAST_STEPS", 0)
    words = [a + b + c for a in "bdfg" for b in "aeio" for c in ("la", "ne", "ro")]
    docs = [(i, f"{words[i % len(words)]} " * 20) for i in range(20 * len(words))]
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("lang", F.lit("en"))
    model = toxicity.learn(documents, spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int"), most_bytes=30_000)
    keys = np.concatenate([keys for _, keys in toxicity.word_keys(pa.array(words))])
    assert (model.rows(keys)[:, 0] > 0).all()


def test_labelled_texts_without_words(spark):
    docs = [(i, [None, "", "12 -", "bala kene", "bala duffer"][i % 5]) for i in range(200)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 4)) for i, _ in docs], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark, documents, labels, F.col("doc_id") % 3 == 1).collect()
    assert len(found) == 200 and all(r["predicted"] == (r["doc_id"] % 5 == 4) for r in found)


def test_labels_are_not_sent_whole_to_every_worker(spark, monkeypatch):
    """Even where they are few, so that a run's shape doesn't change with its size."""
    monkeypatch.setattr(toxicity, "LEAST_STEPS", 0)
    plans, save = [], toxicity.Scratch.save
    monkeypatch.setattr(toxicity.Scratch, "save", lambda self, frame: plans.append(frame._jdf.queryExecution().toString()) or save(self, frame))
    documents = spark.createDataFrame([(i, "bala kene") for i in range(20)], "doc_id long, text string").withColumn("lang", F.lit("en"))
    toxicity.learn(documents, spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int"))
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]
