"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors of at least a given cosine are at most a distance epsilon
apart, along every axis too. The vectors are turned onto their principal
axes and sorted by the cells of a grid of that width. Intervals of this
sequence are boxes; they are joined recursively, and pairs of boxes more than
epsilon apart are skipped with all that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.llm.components import connected_components, merged_links
from feedwork.llm.scratch import Scratch
from feedwork.llm.vectors import directions, matrix, usable_vectors
from feedwork.sources.tables import read_table

LEAST_COSINE = 0.9
GRID_AXES = 8
BOX_AXES = 16
INTERVAL_ROWS = 4096
LEAF_ROWS = 512
BRANCHES = 8
# The axes only decide how much can be skipped, so a sample will do.
AXES_SAMPLE = 10_000


def principal_axes(classes: DataFrame, length: int) -> np.ndarray:
    """Orthogonal axes, those of greatest variance first, from a sample."""
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("embedding").toArrow()
    units = directions(matrix(sample["embedding"].combine_chunks(), length))
    return np.linalg.eigh(np.cov(units.T).reshape(length, length))[1][:, ::-1] if len(units) > 1 else np.eye(length)


def apart(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Squared distance between two boxes."""
    gaps = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return float(gaps @ gaps)


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked rows in two sorted intervals; of one interval with
    itself, each pair once."""
    reach = 2 - 2 * cosine + 1e-9
    box = lambda rows: (rows[:, :BOX_AXES].min(axis=0), rows[:, :BOX_AXES].max(axis=0))
    boxes = {(side, k): box(rows[k : k + LEAF_ROWS]) for side, rows in enumerate((a, b)) for k in range(0, len(rows), LEAF_ROWS)}

    def join(a_leaves: list[int], b_leaves: list[int]):
        if same and a_leaves[0] > b_leaves[-1]:
            return
        bounds = [(np.min([boxes[s, k][0] for k in leaves], axis=0), np.max([boxes[s, k][1] for k in leaves], axis=0)) for s, leaves in enumerate((a_leaves, b_leaves))]
        if apart(*bounds) > reach:
            return
        if len(a_leaves) == len(b_leaves) == 1:
            i, j = a_leaves[0], b_leaves[0]
            left, right = a[i : i + LEAF_ROWS], b[j : j + LEAF_ROWS]
            # A quick pass in single precision, then the exact cosine.
            x, y = np.nonzero(left.astype(np.float32) @ right.astype(np.float32).T >= cosine - 1e-5)
            near = np.einsum("ij,ij->i", left[x], right[y]) >= cosine
            x, y = x[near] + i, y[near] + j
            yield (x[x < y], y[x < y]) if same else (x, y)
        elif len(a_leaves) >= len(b_leaves):
            half = len(a_leaves) // 2
            yield from join(a_leaves[:half], b_leaves)
            yield from join(a_leaves[half:], b_leaves)
        else:
            half = len(b_leaves) // 2
            yield from join(a_leaves, b_leaves[:half])
            yield from join(a_leaves, b_leaves[half:])

    yield from join(list(range(0, len(a), LEAF_ROWS)), list(range(0, len(b), LEAF_ROWS)))


def sorted_intervals(classes: DataFrame, length: int, cosine: float) -> DataFrame:
    """The grid-ordered sequence in intervals, one packed row each: interval,
    ids, copies, vectors (on the principal axes) and the box's low and high."""
    axes, width = principal_axes(classes, length), np.sqrt(2 - 2 * cosine)
    cells = min(GRID_AXES, length)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = directions(matrix(batch["embedding"], length)) @ axes
            cell = np.floor(turned[:, :cells] / max(width, 1e-6)).astype(np.int32)
            rows = pa.array([x.tobytes() for x in turned], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["copies"], pa.array(list(cell), pa.list_(pa.int32())), rows], ["vec_id", "copies", "cell", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            whole = pa.Table.from_batches(held)
            rows = np.frombuffer(b"".join(whole["vector"].to_pylist()), np.float64).reshape(-1, length)
            box = rows[:, :BOX_AXES].min(axis=0), rows[:, :BOX_AXES].max(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), *(pa.array([np.asarray(whole[c], np.int64).tobytes()]) for c in ("vec_id", "copies")), pa.array([rows.tobytes()]), *(pa.array([list(x)]) for x in box)],
                ["interval", "ids", "copies", "vectors", "low", "high"],
            )

    parts = max(1, -(-classes.count() // INTERVAL_ROWS))
    turned = classes.mapInArrow(turn, "vec_id long, copies long, cell array<int>, vector binary")
    ordered = turned.repartitionByRange(parts, "cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    return ordered.mapInArrow(pack, "interval int, ids binary, copies binary, vectors binary, low array<double>, high array<double>")


def near_intervals(scratch: Scratch, intervals: DataFrame, cosine: float) -> DataFrame:
    """Pairs of intervals whose boxes are within reach, found from the whole
    sequence down: each pair of longer intervals that can't be ruled out
    gives way to the pairs of their parts."""
    boxes = intervals.select("interval", "low", "high")
    highest = boxes.agg(F.max("interval")).first()[0] or 0
    levels, span = [], 1
    while span <= highest:
        levels.append(span)
        span *= BRANCHES
    axes = len((boxes.first() or {"low": []})["low"])
    bounds = [F.struct(*(f(F.col(side)[k]).alias(str(k)) for k in range(axes))).alias(side) for side, f in (("low", F.min), ("high", F.max))]
    pairs = scratch.spark.createDataFrame([(0, 0)], "a int, b int")
    for span in reversed(levels or [1]):
        level = boxes.groupBy((F.col("interval") / span).cast("int").alias("node")).agg(*bounds)
        level = level.withColumn("parent", (F.col("node") / BRANCHES).cast("int"))
        a = level.select(F.col("parent").alias("a"), F.col("node").alias("a_node"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
        b = level.select(F.col("parent").alias("b"), F.col("node").alias("b_node"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low.{k}") - F.col(f"b_high.{k}"), F.col(f"b_low.{k}") - F.col(f"a_high.{k}")) for k in range(axes)]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= 2 - 2 * cosine + 1e-9
        pairs = pairs.join(a, "a").join(b, "b").filter((F.col("a_node") <= F.col("b_node")) & near).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    return scratch.save(pairs)


def link_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Link all vectors of at least the given cosine.

    Returns for each row vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable by links, its own included) and
    kept (true for that one). Equal vectors are compared once for all.
    Vectors that are null or zero or hold null or non-finite values link with
    nothing, as do rows without an id. Rows that repeat a vec_id are vectors
    of their own with a shared name.
    """
    scratch = Scratch(spark, "vector_links")
    usable, length = usable_vectors(vectors)
    classes = scratch.save(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    intervals = scratch.save(sorted_intervals(classes, length, cosine))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, rows = ([np.frombuffer(row[f"{side}_{c}"], t) for side in "ab"] for c, t in (("ids", np.int64), ("copies", np.int64), ("vectors", np.float64)))
                same = row["a"] == row["b"]
                links = [np.zeros(len(i), np.int64) for i in ids]
                if same:
                    links[1] = links[0]
                ends = []
                for x, y in linked_pairs(rows[0].reshape(-1, length), rows[1].reshape(-1, length), cosine, same):
                    np.add.at(links[0], x, copies[1][y])
                    np.add.at(links[1], y, copies[0][x])
                    ends.append(merged_links(ids[0][x], ids[1][y]))
                nodes, roots = merged_links(*(np.concatenate(e) for e in zip(*ends))) if ends else (ids[0][:0],) * 2
                count = dict(zip(ids[0].tolist(), links[0].tolist()))
                if not same:
                    for i, n in zip(ids[1].tolist(), links[1].tolist()):
                        count[i] = count.get(i, 0) + n
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array([count[i] for i in nodes.tolist()], pa.int64())], ["a", "b", "links"])

    side = lambda s: intervals.select(F.col("interval").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("ids", "copies", "vectors")))
    pairs = near_intervals(scratch, intervals, cosine).join(side("a"), "a").join(side("b"), "b")
    found = scratch.save(pairs.mapInArrow(compare, "a long, b long, links long"))
    components = connected_components(scratch, found).withColumnRenamed("node", "class")
    links = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    members = classes.select(F.col("embedding").alias("same"), F.col("vec_id").alias("class"), "copies")
    every = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    described = every.join(members, F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("same")), "left")
    component = F.coalesce("component", "class", "vec_id")
    return described.join(links, "class", "left").join(components, "class", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9."""
    return link_vectors(spark, read_table(spark, tables_dir, "embeddings"))
