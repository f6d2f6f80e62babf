"""Hard negatives: for an anchor and each of its positives, the vectors with
another label that are nearly as near.

Vectors are laid out along a Hilbert curve through their most varied
dimensions and written in blocks, so that a block's vectors lie close
together. Each block has a zone map: the smallest and largest value of every
dimension. With it, interval arithmetic bounds the score that any of the
block's vectors can have with an anchor. Only blocks whose bounds reach into
the range of scores that a positive asks for are read and compared.

Scores are inner products of whole numbers, so they are exact and every tie is
a true one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
SCALE = 256
# Components stay below this, so that doubles hold every score exactly.
LARGEST = 1 << 21
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
BLOCK_VECTORS = 1024
PART_VECTORS = 1 << 17
# Anchors sent to the workers at once, and ranges compared with a block at once.
GROUP_ANCHORS = 1 << 12
CHUNK_RANGES = 1 << 10
BLOCKS = "part int, ids binary, labels binary, low binary, high binary, vectors binary"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "range long, id long, score long"


# -- layout -------------------------------------------------------------------

def usable_rows(vectors: DataFrame, anchor: Column) -> tuple[DataFrame, int]:
    """vec_id, label, the components as whole numbers and whether it is an
    anchor, of the rows that take part, and the vectors' length: the most
    frequent one."""
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                           F.coalesce(anchor, F.lit(False)).alias("anchor")).filter(
        "vec_id is not null and label is not null and size(embedding) > 0")
    usual = given.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 1
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x * SCALE) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("int"))
    return given.filter((F.size("embedding") == length) & small).select("vec_id", "label", whole.alias("vector"), "anchor"), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int32).reshape(-1, length)


def spread(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean and standard deviation of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, length))
        for batch in batches:
            found = matrix(batch["vector"], length).astype(float)
            sums += [np.full(length, len(found)), found.sum(axis=0), (found * found).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), *map(pa.array, sums)], ["dimension", "n", "x", "xx"])

    parts = rows.select("vector").mapInArrow(add, "dimension long, n double, x double, xx double")
    found = parts.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx")]).orderBy("dimension").toPandas()
    n = np.maximum(found["n"].to_numpy(), 1)
    mean = found["x"].to_numpy() / n
    return mean, np.sqrt(np.maximum(found["xx"].to_numpy() / n - mean * mean, 0))


def along_curve(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells, one row each, along a Hilbert curve.

    From the coarsest bit on, each axis undoes the turn that the curve takes in
    the half it lies in; the Gray code of what is left is the place.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        half, below = np.int64(1 << bit), np.int64((1 << bit) - 1)
        for axis in range(len(x)):
            upper = x[axis] & half != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << bit) != 0, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def laid_out(rows: DataFrame, length: int) -> DataFrame:
    """The rows with their place along the curve."""
    mean, deviation = spread(rows, length)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    width = np.maximum(deviation[axes], 1e-9) * 5 / (1 << CURVE_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor((matrix(batch["vector"], length)[:, axes] - mean[axes]) / width) + (1 << CURVE_BITS - 1)
            curve = along_curve(np.clip(steps, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], [*batch.schema.names, "curve"])

    return rows.mapInArrow(place, "vec_id long, label long, vector array<int>, anchor boolean, curve long")


def packed_blocks(rows: DataFrame, length: int) -> DataFrame:
    """The rows in blocks along the curve, each with its zone map. A part is
    what one task wrote, and a file of its own. Very many equal vectors are told
    apart by id, so they fill as many blocks as they need."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= BLOCK_VECTORS:
                table = pa.Table.from_batches(held).combine_chunks()
                yield packed(table.slice(0, BLOCK_VECTORS), part)
                held = table.slice(BLOCK_VECTORS).to_batches()
        if held:
            yield packed(pa.Table.from_batches(held).combine_chunks(), part)

    def packed(table: pa.Table, part: int) -> pa.RecordBatch:
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(table["vector"].combine_chunks(), length)
        order = np.argsort(ids, kind="stable")
        values = [ids[order], labels[order], vectors.min(axis=0), vectors.max(axis=0), vectors[order]]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([v.tobytes()]) for v in values]], names)

    names = ["part", "ids", "labels", "low", "high", "vectors"]
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_VECTORS))
    ordered = rows.repartitionByRange(parts, "curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    return ordered.select("vec_id", "label", "vector").mapInArrow(pack, BLOCKS)


# -- search -------------------------------------------------------------------

@dataclass
class Search:
    """Ranges of scores to look into: for each the anchor's vector, id and
    label, and the lowest and highest score. Either the anchor's label is wanted
    or any other, and the ``best`` highest scores of each range."""

    vectors: np.ndarray
    anchors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int

    def chunks(self) -> Iterator[slice]:
        for start in range(0, len(self.anchors), CHUNK_RANGES):
            yield slice(start, start + CHUNK_RANGES)

    def reaching(self, span: slice, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which ranges the scores of a block between ``low`` and ``high`` may
        reach. An anchor's score is largest with each component at the end
        that its own sign favours."""
        up, down = np.maximum(self.vectors[span], 0), np.minimum(self.vectors[span], 0)
        return (up @ high + down @ low >= least[span]) & (up @ low + down @ high <= self.high[span])

    def found_in(self, span: slice, least: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, vectors: bytes) -> tuple[np.ndarray, ...] | None:
        """The block's vectors within the chunk's ranges: range, id, score."""
        asked = np.flatnonzero(self.reaching(span, low, high, least))
        if not len(asked):
            return None
        at = asked + span.start
        block = np.frombuffer(vectors, np.int32).reshape(len(ids), -1).astype(float)
        scores = self.vectors[at] @ block.T
        fits = (scores >= least[at, None]) & (scores <= self.high[at, None])
        fits &= (labels == self.labels[at, None]) == self.same_label
        if self.same_label:
            fits &= ids != self.anchors[at, None]
        if fits.sum() > 4 * self.best * len(at):
            # Many fit: keep the best ones of this block. Its ids ascend, so the
            # first ones of equal scores are enough.
            held = np.where(fits, scores, -np.inf)
            last = np.partition(held, -min(self.best, len(ids)), axis=1)[:, -min(self.best, len(ids)), None]
            ties = fits & (held == last)
            fits = (held > last) | (ties & (np.cumsum(ties, axis=1) <= self.best))
        row, column = np.nonzero(fits)
        return at[row], ids[column], scores[row, column]


def best_of(ranges: np.ndarray, ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """The ``best`` highest scores of each range, ties by id."""
    order = np.lexsort((ids, -scores, ranges))
    ranges, ids, scores = ranges[order], ids[order], scores[order]
    first = np.searchsorted(ranges, ranges)
    keep = np.arange(len(ranges)) - first < best
    return ranges[keep], ids[keep], scores[keep]


def search(blocks: DataFrame, wanted: Search) -> DataFrame:
    """Each range's best vectors: range, id, score and rank."""
    shared = blocks.sparkSession.sparkContext.broadcast(wanted)

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            zones = [np.frombuffer(zone, np.int32).astype(float) for c in ("low", "high") for zone in batch[c].to_pylist()]
            pairs = zip(zones[: len(batch)], zones[len(batch) :])
            yield batch.select(["part"]).filter(pa.array([any(own.reaching(span, low, high, own.low).any() for span in own.chunks()) for low, high in pairs], pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        least = own.low.copy()
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                low, high = (np.frombuffer(row[c], np.int32).astype(float) for c in ("low", "high"))
                hits = [hit for span in own.chunks() if (hit := own.found_in(span, least, ids, labels, low, high, row["vectors"]))]
                if any(len(hit[0]) for hit in hits):
                    found = best_of(*map(np.concatenate, zip(found, *hits)), own.best)
                    # From now on a range with enough vectors asks for more than its last.
                    ends = np.flatnonzero(np.diff(found[0], append=-1))
                    full = ends[ends - np.searchsorted(found[0], found[0][ends]) == own.best - 1]
                    least[found[0][full]] = found[2][full]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["range", "id", "score"])

    # The zone maps tell which parts to read; there is one for every 2^17 vectors.
    parts = [row["part"] for row in blocks.select("part", "low", "high").mapInArrow(reached, "part int").distinct().toLocalIterator()]
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
    return blocks.filter(F.col("part").isin(parts)).mapInArrow(compare, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted.best)


def anchor_groups(anchors: DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors in groups along the curve: ids, labels and vectors."""
    held = []
    rows = anchors.orderBy("curve", "vec_id").select("vec_id", "label", "vector").toLocalIterator()
    for row in rows:
        held.append(row)
        if len(held) == GROUP_ANCHORS:
            yield tuple(np.array([r[i] for r in held]) for i in range(3))
            held = []
    if held:
        yield tuple(np.array([r[i] for r in held]) for i in range(3))


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives for every row of ``vectors`` that ``anchor`` picks.

    ``vectors`` holds vec_id, label and embedding. Components count as
    floor(256 * x), and two rows' score is their inner product. An anchor's
    positives are its 5 nearest other rows of its label; for each, the 10
    nearest rows of other labels follow whose score is 30 to 90 percent of the
    positive's. Equal scores rank by vec_id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows without a vec_id or label take no part, nor do vectors that are null,
    of an unusual length, or that hold null, NaN, infinity or components of 8192
    or more in size. Rows that repeat a vec_id are rows of their own, but none is
    a positive of its own id; of repeated anchors each counts once, by its
    smallest label and vector.
    """
    scratch = Scratch(spark, "hard_negatives")
    rows, length = usable_rows(vectors, anchor)
    rows = scratch.save(laid_out(rows, length))
    blocks = scratch.save(packed_blocks(rows, length))
    anchors = rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "curve")).alias("a")).select("vec_id", "a.*")
    found = spark.createDataFrame([], MINED)
    for ids, labels, given in anchor_groups(anchors):
        every = np.full(len(ids), np.inf)
        near = search(blocks, Search(given.astype(float), ids, labels, -every, every, True, POSITIVES)).toPandas()
        at, score = (near[c].to_numpy(np.int64) for c in ("range", "score"))
        low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
        windows = Search(given[at].astype(float), ids[at], labels[at], low.astype(float), high.astype(float), False, NEGATIVES)
        pairs = spark.createDataFrame(
            pa.table({"range": np.arange(len(at)), "anchor_id": ids[at], "positive_id": near["id"].to_numpy(np.int64), "positive_score": score}))
        mined = search(blocks, windows).join(F.broadcast(pairs), "range")
        found = found.unionByName(scratch.save(mined.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    return found
