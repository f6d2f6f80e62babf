"""Log probabilities of texts under a bigram model held in a Bloom filter.

The filter keeps no n-grams and no numbers. A count is rounded to a level on
a logarithmic scale, and an n-gram of level q is entered once for each level
from 1 to q. Probing level after level until one is missing gives the level
back, at most too high, and rarely. The filter is cut into segments by n-gram
hash; each is filled by the task that merges its n-grams' counts, is as large as
these need, and is kept in the shared folder. However large the filter becomes,
workers hold only a group of its segments at a time: texts are scored in as many
rounds as there are groups. A token pair lies in the group of its second word,
so that each round can add up finished terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch
from feedwork.llm.words import grams, mix, word_slices
from feedwork.sources.tables import read_table

# Every text ends with this token, which no word's hash stands for.
END = np.uint64(0x6A09E667F3BCC908)
PROBES = 4
# With so many bits for each entry, a probe for a missing one errs once in 400.
ENTRY_BITS = 16
# What a worker holds of the filter at a time.
GROUP_BYTES = 1 << 26
# How many words of evidence the one-word estimate counts for.
PRIOR_WORDS = 50.0
SEGMENT_GRAMS = 1 << 21
SLICE_TOKENS = 1 << 18
# No more words than this can each make up a 2^21st of all tokens.
FREQUENT_SHARE = 1 << 21


def tokens_of(words, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slice's words with an end token after each row, and the rows' bounds."""
    return np.insert(words.hashes, row_starts[1:], END), row_starts + np.arange(len(row_starts))


def token_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Packed tokens in slices of whole rows: the first row, the last
    (exclusive), their tokens and the rows' bounds."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 8 if len(column) else np.zeros(1, np.int64)
    tokens = np.frombuffer(data, np.uint64, int(ends[-1])) if len(column) else np.zeros(0, np.uint64)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_TOKENS, "right")) - 1)
        yield first, last, tokens[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def pairs_of(tokens: np.ndarray, rows: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring tokens in one row, and the second's place. The
    first ``slot_bits`` bits are those of the second token."""
    inner = np.ones(len(tokens), bool)
    inner[rows[:-1]] = False
    places = np.flatnonzero(inner)
    rest = np.uint64(2 ** (64 - slot_bits) - 1)
    return tokens[places] & ~rest | grams(tokens, 2)[places - 1] & rest, places


def level_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return 1 + np.floor(np.log2(counts)).astype(np.int64)


def count_at(levels: np.ndarray) -> np.ndarray:
    """The middle of each level's counts; 0 for level 0."""
    return np.where(levels > 0, (3 * 2.0 ** (levels - 1) - 1) / 2, 0.0)


class CountFilter:
    """Rounded n-gram counts as bits. Of ``segments`` parts by hash, those from
    ``first`` on are held, each in its own number of bytes (``sizes``)."""

    def __init__(self, bits: np.ndarray, segments: int, first: int = 0, sizes: np.ndarray | None = None):
        self.bits, self.segments, self.first = bits, segments, first
        sizes = np.array([len(bits)]) if sizes is None else sizes
        self.widths = sizes.astype(np.uint64) * np.uint64(8)
        self.starts = (np.cumsum(sizes) - sizes) * 8

    def positions(self, hashes: np.ndarray, level: int, probe: int, segment: np.ndarray | int) -> np.ndarray:
        draws = mix(hashes + np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % 2**64))
        return self.starts[segment] + ((draws >> np.uint64(32)) * self.widths[segment] >> np.uint64(32)).astype(np.int64)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Enter n-grams into a filter that is one segment by itself."""
        levels = level_of(counts)
        for level in range(1, int(levels.max(initial=0)) + 1):
            held = hashes[levels >= level]
            for probe in range(PROBES):
                at = self.positions(held, level, probe, 0)
                np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the hashes' segments are among those held."""
        segment = segment_of(hashes, self.segments)
        return (segment >= self.first) & (segment < self.first + len(self.starts))

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(hashes), np.int64)
        segment = segment_of(hashes, self.segments) - self.first
        left, level = np.arange(len(hashes)), 0
        while len(left):
            level += 1
            for probe in range(PROBES):
                at = self.positions(hashes[left], level, probe, segment[left])
                left = left[self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
            levels[left] = level
        return count_at(levels)


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and their counts added up."""
    hashes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1))) if len(hashes) else np.zeros(0, int)
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def counted(batches: Iterator[pa.RecordBatch], kinds) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of the hashes that ``kinds(tokens, rows)`` gives, merged within
    a task and handed on whenever there are many."""
    parts, held = [], 0
    for batch in batches:
        for _, _, tokens, rows in token_slices(batch["tokens"]):
            found = kinds(tokens, rows)
            parts.append((found, np.ones(len(found), np.int64)))
            held += len(found)
            if held >= SEGMENT_GRAMS:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held >= SEGMENT_GRAMS // 2:
                    yield parts.pop()
                    held = 0
    if parts:
        yield merged(parts)


def tokenized(texts: DataFrame) -> DataFrame:
    """The texts' tokens as packed hashes in place of ``text``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch["text"]):
                tokens, rows = tokens_of(part, part.rows)
                packed = pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(rows * 8), pa.py_buffer(tokens)])
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([own["row"], own["doc_id"], own["held_out"], packed.cast(pa.binary())], ["row", "doc_id", "held_out", "tokens"])

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(pack, "row long, doc_id long, held_out boolean, tokens binary")


def token_counts(training: DataFrame) -> DataFrame:
    """How often each token occurs in all training texts: word, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in counted(batches, lambda tokens, rows: tokens):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "count"])

    return training.select("tokens").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def build_filter(training: DataFrame, segments: int, slot_bits: int) -> DataFrame:
    """The filter of all tokens and token pairs: segment, size, bits.

    Tasks send their merged counts as packed arrays, one for each segment.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in counted(batches, lambda tokens, rows: np.concatenate([tokens, pairs_of(tokens, rows, slot_bits)[0]])):
            cuts = np.searchsorted(segment_of(hashes, segments), np.arange(segments + 1))
            rows = [(k, hashes[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["segment", "hashes", "counts"])

    def fill(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            parts += [(np.frombuffer(h, np.uint64), np.frombuffer(c, np.uint32).astype(np.int64)) for h, c in zip(batch["hashes"].to_pylist(), batch["counts"].to_pylist())]
            parts = [merged(parts)]
        hashes, counts = parts[0]
        size = -(-int(level_of(counts).sum()) * ENTRY_BITS // 8)
        own = CountFilter(np.zeros(size, np.uint8), 1)
        own.add(hashes, counts)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([size], pa.int64()), pa.array([own.bits.tobytes()])], ["segment", "size", "bits"])

    packed = training.select("tokens").mapInArrow(count, "segment int, hashes binary, counts binary")
    return packed.groupBy("segment").applyInArrow(fill, "segment int, size long, bits binary")


def filter_groups(filled: DataFrame, segments: int, slots: int) -> Iterator[CountFilter]:
    """The filter in groups of whole slots, each of about GROUP_BYTES at most."""
    sizes = np.ones(segments, np.int64)  # a segment without n-grams is an empty byte
    for row in filled.select("segment", "size").toLocalIterator():
        sizes[row["segment"]] = row["size"]
    of_slot = sizes.reshape(slots, -1).sum(axis=1)
    first = 0
    while first < slots:
        last = first + max(1, int(np.searchsorted(np.cumsum(of_slot[first:]), GROUP_BYTES, "right")))
        a, b = (k * (segments // slots) for k in (first, last))
        ends = np.cumsum(sizes[a:b])
        bits = np.zeros(ends[-1], np.uint8)
        for row in filled.filter(F.col("segment").between(a, b - 1)).select("segment", "bits").toLocalIterator():
            end = ends[row["segment"] - a]
            bits[end - len(row["bits"]) : end] = np.frombuffer(row["bits"], np.uint8)
        yield CountFilter(bits, segments, a, sizes[a:b])
        first = last


def model_terms(model: CountFilter, tokens: np.ndarray, rows: np.ndarray, total: int, distinct: int, slot_bits: int) -> np.ndarray:
    """What the tokens in the model's segments add to log10 probabilities.

    A token after another has the probability (together + PRIOR_WORDS * alone)
    / (before + PRIOR_WORDS). The numerator's logarithm is the token's own term,
    the denominator's that of the token before it.
    """
    own = model.holds(tokens)
    seen = np.zeros(len(tokens))
    seen[own] = model.counts(tokens[own])
    alone = (seen + 1) / (total + distinct + 1)
    pairs, places = pairs_of(tokens, rows, slot_bits)
    pairs, places = pairs[own[places]], places[own[places]]
    terms = np.log10(alone)
    # No pair is more frequent than its words.
    terms[places] = np.log10(np.minimum(model.counts(pairs), seen[places]) + PRIOR_WORDS * alone[places])
    followed = np.ones(len(tokens), bool)
    followed[rows[1:] - 1] = False
    terms[followed] -= np.log10(seen[followed] + PRIOR_WORDS)
    return np.where(own, terms, 0.0)


def score_texts(spark: SparkSession, documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    texts hold), train_tokens, base_score and score. The base score takes
    each token by itself with one added to its exact count; the score is the
    bigram model's. Null and empty texts consist of the end token. Repeated
    rows are scored each; a null in ``held_out`` counts as false. Without
    training texts all probabilities rest on the added ones.
    """
    scratch = Scratch(spark, "lm_scores")
    texts = scratch.save(tokenized(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))))
    training = texts.filter(~F.col("held_out"))
    counts = scratch.save(token_counts(training))
    sums = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = sums["total"], sums["distinct"]
    # An n-gram has no more entries than occurrences, so a slot is at most about a quarter of a group.
    slot_bits = (8 * total * ENTRY_BITS // 8 // GROUP_BYTES).bit_length()
    slots = 1 << slot_bits
    segments = slots * max(1, -(-8 // slots), -(-2 * total // (SEGMENT_GRAMS * slots)))
    filled = scratch.save(build_filter(training, segments, slot_bits))
    # Frequent words' counts go to every worker: at most 2^21 words can pass.
    frequent = counts.filter(F.col("count") * FREQUENT_SHARE >= total).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value
        for batch in batches:
            for first, last, tokens, rows in token_slices(batch["tokens"]):
                signed = tokens.view(np.int64)
                at = np.minimum(np.searchsorted(words, signed), max(0, len(words) - 1))
                found = words[at] == signed if len(words) else np.zeros(len(tokens), bool)
                logs = np.zeros(len(tokens))
                logs[found] = np.log10(known[at[found]] + 1)
                add = lambda x: np.add.reduceat(x, rows[:-1])
                own = batch.slice(first, last - first)
                sizes = np.diff(rows)
                head = [own["row"], own["doc_id"], own["held_out"], pa.array(sizes), pa.array(add(found.astype(np.int64))), pa.array(add(logs))]
                rest = np.flatnonzero(~found)
                of_row = np.repeat(np.arange(len(sizes)), sizes)[rest]
                ends = np.searchsorted(of_row, np.arange(len(sizes) + 1)).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed[rest]))
                yield pa.RecordBatch.from_arrays([*head, rare], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_found", "logs", "rare"]
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_found long, logs double, rare array<long>"
    scored = scratch.save(texts.mapInArrow(score, schema))
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.filter(F.col("count") * FREQUENT_SHARE < total), "word")
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    )

    def add_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, tokens, rows in token_slices(batch["tokens"]):
                terms = np.add.reduceat(model_terms(group.value, tokens, rows, total, distinct, slot_bits), rows[:-1])
                yield pa.RecordBatch.from_arrays([batch["row"].slice(first, last - first), pa.array(terms)], ["row", "terms"])

    rounds = []
    for model in filter_groups(filled, segments, slots):
        group = spark.sparkContext.broadcast(model)
        rounds.append(scratch.save(texts.select("row", "tokens").mapInArrow(add_terms, "row long, terms double")))
        group.destroy()
    scores = reduce(DataFrame.unionByName, rounds).groupBy("row").agg(F.sum("terms").alias("score"))
    none = F.lit(0)
    base = F.col("logs") + F.coalesce("rare_logs", none) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(scores, "row").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_found") + F.coalesce("n_rare", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    return score_texts(spark, documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
