"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of two, found by the hashes of the word and of its
first letters, so that new forms of a known word are understood. Filters over one, two and
three words in a row look for telling phrases, and each filter's strongest
answer anywhere in the text counts. Only the text goes into a score; how high it
must be for a text to count as toxic is set for each language.

The classifier learns from all labelled texts. They are dealt to shards; each
round, every shard goes on from the same classifier by itself, and the mean of
what the shards have changed makes the next one. The driver holds the classifier
alone, whose size is fixed, and never a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch
from feedwork.llm.words import SPACES, Words, word_slices
from feedwork.sources.tables import read_table

# A shard holds about so many bytes of texts.
SHARD_BYTES = 8 << 20
TABLE_ROWS = 1 << 18
VECTOR = 8
FILTERS = 8
STEM_LETTERS = 4
STEM = np.uint64(0x3C6EF372FE94F82B)
WIDTHS = (1, 2, 3)
# In each round, a shard goes through its texts once or more.
ROUNDS = 3
# Few texts are gone through more often, up to so many steps.
LEAST_STEPS = 15_000
RATE = 0.05
START = 0.2
# Words and stems in fewer labelled texts have no vector of their own.
LEAST_TEXTS = 3
SURE = 0.7
# Languages with fewer texts of either kind to set a limit by share one.
LEAST_IN_LANGUAGE = 20
# Limits are told apart by so many levels of the score.
LEVELS = 10_000
# Shards send their changes in slices of so many numbers.
SLICE = 1 << 16
# A task hands its words' counts on whenever it holds so many.
HELD_WORDS = 1 << 20
SCORED = "doc_id long, lang string, held_out boolean, score double"

#: Letters and the bytes of characters beyond ASCII make up words here.
BETWEEN = SPACES.copy()
BETWEEN[:128] = True
BETWEEN[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


def word_keys(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """A column's words in slices, with the hashes of each word and its stem."""
    for words in word_slices(texts, BETWEEN, STEM_LETTERS):
        yield words, np.stack([words.hashes, words.begins ^ STEM], axis=1)


#: All that is learnt, by name, with its shape.
SHAPES: dict[object, tuple[int, ...]] = {
    "vectors": (TABLE_ROWS, VECTOR), "weights": (len(WIDTHS) * FILTERS,), "offset": (1,),
    **{("filter", w): (w, VECTOR, FILTERS) for w in WIDTHS}, **{("bias", w): (FILTERS,) for w in WIDTHS},
}


def parts_of(values: np.ndarray) -> dict[object, np.ndarray]:
    """Views of the parts that lie one after another in ``values``."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(values, ends))}


def answers(parts: dict[object, np.ndarray], rows: np.ndarray) -> list[np.ndarray]:
    """Each filter's answer at each place; ``rows`` ends with a filler
    for every place that the widest filter needs beyond the last word."""
    found, n = parts["vectors"][rows].sum(axis=1), len(rows) - max(WIDTHS) + 1
    return [sum(found[k : k + n] @ parts["filter", w][k] for k in range(w)) + parts["bias", w] for w in WIDTHS]


@dataclass
class Classifier:
    """Row 0 of the vectors stands for all words and stems that have none."""

    tags: np.ndarray
    values: np.ndarray
    limits: dict[str | None, float] = field(default_factory=dict)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        row = (hashes % np.uint64(TABLE_ROWS)).astype(np.int64)
        return np.where(self.tags[row] == hashes, row, 0)

    def scores(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of the texts between ``bounds``, set apart by fillers."""
        gap, parts = max(WIDTHS) - 1, parts_of(self.values)
        rows = np.insert(self.rows(keys), np.repeat(bounds[1:], gap), 0, axis=0)
        starts = bounds[:-1] + gap * np.arange(len(bounds) - 1)
        rows = np.append(rows, np.zeros((gap, 2), np.int64), axis=0)
        pooled = np.concatenate([np.maximum.reduceat(a, starts) for a in answers(parts, rows)], axis=1)
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ parts["weights"] + parts["offset"][0])))


def untrained(words: np.ndarray, seen: np.ndarray, in_toxic: np.ndarray, share: float) -> Classifier:
    """A classifier that has a vector for each of the ``words``, no two of which
    have the same row. Vectors start from how much oftener than by chance a
    word is in toxic texts."""
    rng = np.random.default_rng(1)
    places = (words % np.uint64(TABLE_ROWS)).astype(np.int64)
    model = Classifier(np.zeros(TABLE_ROWS, np.uint64), np.zeros(sum(np.prod(s) for s in SHAPES.values()), np.float32))
    model.tags[places] = words
    parts = parts_of(model.values)
    for name, scale in ("vectors", 0.1), *((("filter", w), 0.3) for w in WIDTHS), ("weights", 0.3):
        parts[name][:] = rng.normal(0, scale, parts[name].shape)
    parts["vectors"][0] = 0
    chance = seen * share
    parts["vectors"][places, 0] = (in_toxic - chance) / np.sqrt(chance + 1) * START
    return model


def descend(values: np.ndarray, squares: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, passes: int, seed: int) -> None:
    """Fit ``values`` by gradient descent, one text at a time; each step
    touches only the words that gave the filters' strongest answers."""
    rng = np.random.default_rng(seed)
    parts, sums_of = parts_of(values), parts_of(squares)

    def step(key, at, slope: np.ndarray) -> None:
        sums_of[key][at] += slope * slope
        parts[key][at] -= RATE * slope / np.sqrt(sums_of[key][at])

    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            found = answers(parts, rows[i])
            best = [a.argmax(0) for a in found]
            pooled = np.maximum(np.concatenate([a.max(0) for a in found]), 0)
            error = 1 / (1 + np.exp(-(pooled @ parts["weights"] + parts["offset"][0]))) - toxic[i]
            back = (error * parts["weights"] * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
            step("weights", slice(None), error * pooled)
            step("offset", slice(None), np.full(1, error, np.float32))
            for width, place, slope in zip(WIDTHS, best, back):
                live = np.flatnonzero(slope)
                for k in range(width):
                    word = rows[i][place[live] + k]
                    held = parts["vectors"][word].sum(axis=1)
                    back_to_word = slope[live, None] * parts["filter", width][k][:, live].T
                    step(("filter", width), (k, slice(None), live), held * slope[live, None])
                    known, at = np.unique(word, return_inverse=True)
                    sums = np.zeros((len(known), VECTOR), np.float32)
                    np.add.at(sums, at.reshape(-1), np.repeat(back_to_word, 2, axis=0))
                    step("vectors", known[known > 0], sums[known > 0])
                step(("bias", width), live, slope[live])


def known_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words and stems that get a vector, in how many texts they are, and
    in how many toxic ones. Of those with the same row, the most frequent gets it."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, *counts = (np.concatenate(x) for x in zip(*parts))
        words, at = np.unique(words, return_inverse=True)
        return words, *(np.bincount(at, c, len(words)).astype(np.int64) for c in counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            toxic = np.asarray(batch["toxic"])
            for words, keys in word_keys(batch["text"]):
                for row, a, b in zip(range(words.first, words.last), words.rows, words.rows[1:]):
                    own = np.unique(keys[a:b])
                    parts.append((own, np.ones(len(own)), np.full(len(own), toxic[row])))
                    held += len(own)
                if held >= HELD_WORDS:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held >= HELD_WORDS // 2:
                        yield packed(parts.pop())
                        held = 0
        if parts:
            yield packed(merged(parts))

    packed = lambda found: pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), *map(pa.array, found[1:])], ["word", "seen", "toxic"])
    place = F.col("word").bitwiseAND(F.lit(TABLE_ROWS - 1))
    counts = texts.select("text", "toxic").mapInArrow(count, "word long, seen long, toxic long").groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    best = counts.filter((F.col("seen") >= LEAST_TEXTS) & (place != 0)).groupBy(place.alias("place")).agg(F.max(F.struct("seen", "word", "toxic")).alias("best"))
    found = best.select("best.*").toArrow()
    return np.asarray(found["word"]).view(np.uint64), np.asarray(found["seen"]), np.asarray(found["toxic"])


def packed_shards(texts: DataFrame, model: Classifier) -> DataFrame:
    """One row for each shard: its texts' words as rows of the vectors."""
    shared = texts.sparkSession.sparkContext.broadcast(model.tags)

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = Classifier(shared.value, np.zeros(0, np.float32)), []
        for batch in batches:
            toxic = np.asarray(batch["toxic"])
            for words, keys in word_keys(batch["text"]):
                rows = known.rows(keys).astype(np.int32)
                found += [(b - a, zlib.crc32(rows[a:b].tobytes()), int(toxic[i]), rows[a:b].tobytes()) for i, a, b in zip(range(words.first, words.last), words.rows, words.rows[1:])]
        sizes, _, toxic, rows = zip(*sorted(found))
        columns = [[key[0].as_py()], [np.array(sizes, np.int64).tobytes()], [np.array(toxic, np.int8).tobytes()], [b"".join(rows)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))], ["shard", "sizes", "toxic", "rows"])

    return texts.select("shard", "text", "toxic").groupBy("shard").applyInArrow(pack, "shard int, sizes binary, toxic binary, rows binary")


def next_round(shards: DataFrame, values: np.ndarray, squares: np.ndarray, passes: int, seed: int) -> None:
    """Let every shard go on from ``values``, and add the mean of its changes over
    the shards that changed a number."""
    shared = shards.sparkSession.sparkContext.broadcast((values, squares))
    fillers = np.zeros((max(WIDTHS) - 1, 2), np.int32)

    def learn_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, toxic, rows = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in (("sizes", np.int64), ("toxic", np.int8), ("rows", np.int32)))
                # A text without words has one place, where only fillers are.
                texts = [np.concatenate([t if len(t) else fillers[:1], fillers]) for t in np.split(rows.reshape(-1, 2), np.cumsum(sizes)[:-1])]
                own = [x.copy() for x in shared.value]
                descend(*own, texts, toxic.astype(np.float32), passes, seed)
                changes = [x - old for x, old in zip(own, shared.value)]
                for k, at in enumerate(range(0, len(changes[0]), SLICE)):
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([x[at : at + SLICE].tobytes()], pa.binary()) for x in changes)], ["slice", "change", "growth"])

    def mean(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = times = 0
        for batch in batches:
            for change, growth in zip(batch["change"], batch["growth"]):
                both = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in (change, growth)]).astype(np.float64)
                sums, times = sums + both, times + (both[1] > 0)
        change, growth = (sums / np.maximum(times, 1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([change.tobytes()]), pa.array([growth.tobytes()])], ["slice", "change", "growth"])

    schema = "slice int, change binary, growth binary"
    found = shards.mapInArrow(learn_alone, schema).groupBy("slice").applyInArrow(mean, schema).toArrow()
    for k, *changes in zip(*(found[c].to_pylist() for c in ("slice", "change", "growth"))):
        for whole, change in zip((values, squares), changes):
            whole[k * SLICE : (k + 1) * SLICE] += np.frombuffer(change, np.float32)
    shared.destroy()


def best_limit(levels: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The limit with the fewest wrong decisions, in the middle of its gap,
    given how many texts of each kind have each of the rising levels."""
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    edges = np.concatenate([[0.0], levels / LEVELS, [1.0]])
    at = np.flatnonzero(wrong == wrong.min())
    k = at[np.argmax(edges[at + 1] - edges[at])]
    return float((edges[k] + edges[k + 1]) / 2)


def language_limits(scored: DataFrame) -> dict[str | None, float]:
    """The limit for each language with enough texts, and at None the one for
    all others, from lang, score and toxic."""
    level = F.round(F.col("score") * LEVELS).cast("int").alias("level")
    counts = scored.groupBy("lang", level).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).cache()
    sums = [F.sum(c).alias(c) for c in ("toxic", "clean")]
    enough = counts.groupBy("lang").agg(*sums).filter(F.least("toxic", "clean") >= LEAST_IN_LANGUAGE).select("lang")
    every = counts.groupBy("level").agg(*sums).toPandas().sort_values("level")
    own = counts.join(enough, "lang").toPandas().sort_values("level")
    counts.unpersist()
    limit = lambda rows: best_limit(*(rows[c].to_numpy(np.int64) for c in ("level", "toxic", "clean")))
    return ({None: limit(every)} if len(every) else {}) | {lang: limit(rows) for lang, rows in own.groupby("lang")}


def learn(documents: DataFrame, labels: DataFrame, most_bytes: int = SHARD_BYTES) -> Classifier:
    """Learn from all labelled texts, in shards of about ``most_bytes``. A
    quarter of the texts is kept back to set the limits."""
    scratch = Scratch(documents.sparkSession, "toxicity")
    known = labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)").distinct()
    draw = F.xxhash64("labelled")
    # Labels grow with the texts, so they are never sent to every worker.
    texts = scratch.save(documents.join(known.hint("merge"), F.col("doc_id") == F.col("labelled")).select("text", "toxic", "lang", draw.alias("draw")))
    kept = F.pmod("draw", F.lit(4)) == 3
    training = texts.filter(~kept)
    sums = training.agg(F.count("*").alias("texts"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    model = untrained(*known_words(training), sums["toxic"] / max(1, sums["texts"]))
    shard = F.pmod(F.shiftright("draw", 2), F.lit(-(-sums["bytes"] // most_bytes) or 1)).cast("int")
    shards = scratch.save(packed_shards(training.withColumn("shard", shard), model))
    squares = np.full(len(model.values), 1e-3, np.float32)
    passes = max(ROUNDS, LEAST_STEPS // max(1, sums["texts"]))
    for k in range(ROUNDS):
        next_round(shards, model.values, squares, -(-passes // ROUNDS), k)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, keys in word_keys(batch["text"]):
                own = batch.slice(words.first, words.last - words.first)
                yield pa.RecordBatch.from_arrays([own["lang"], own["toxic"], pa.array(shared.value.scores(keys, words.rows).astype(np.float64))], ["lang", "toxic", "score"])

    model.limits = language_limits(texts.filter(kept).select("text", "toxic", "lang").mapInArrow(score, "lang string, toxic int, score double"))
    shared.destroy()
    return model


def score_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text for toxicity.

    The classifier learns from labelled texts that aren't held out. Returns
    doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7) and
    flagged, which holds the score against the limit of the text's language;
    unknown languages share one limit. Null and empty texts get the score of
    a text without known words, repeated rows one each, and a null in
    ``held_out`` counts as false. Without labels every text scores alike and
    none is flagged.
    """
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    shared = spark.sparkContext.broadcast(learn(texts.filter(~F.col("held_out")), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, keys in word_keys(batch["text"]):
                own = batch.slice(words.first, words.last - words.first)
                found = pa.array(shared.value.scores(keys, words.rows).astype(np.float64))
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["lang"], own["held_out"], found], ["doc_id", "lang", "held_out", "score"])

    limits = shared.value.limits
    default = F.lit(limits.get(None, 2.0))
    of_language = [F.when(F.col("lang") == k, F.lit(v)) for k, v in limits.items() if k is not None]
    return texts.mapInArrow(score, SCORED).select(
        "doc_id", "held_out", "score", (F.col("score") >= SURE).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce(*of_language, default)).alias("flagged"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_toxicity(spark, documents, labels, F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
