"""Nearest neighbours by cosine through small-world graphs.

The vectors are dealt into shards of bounded size. Each shard gets a
hierarchy of graphs, every level holding a fraction of the level below, with
the neighbours of all its vectors in one flat array. Queries descend through
the levels, widen their search on the lowest one, and the best answers of all
shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch
from feedwork.llm.vectors import directions, matrix, usable_vectors
from feedwork.sources.tables import read_table

SHARD_ROWS = 16384
QUERY_ROWS = 1024
LINKS = 24
CANDIDATES = 48
LEVEL_SHARE = 16
SEARCH_WIDTH = 256
STEP_NODES = 8
BLOCK = 1024


def graph(units: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Links between ``members``: a row of places for each, -1 where there is
    none. Half of them lead to near vectors that lie in different directions,
    then to the nearest; the other half are links from elsewhere."""
    vectors, n = units[members], len(members)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    width = min(CANDIDATES, n - 1)
    for start in range(0, n if width else 0, BLOCK):
        rows = np.arange(start, min(start + BLOCK, n))
        likeness = vectors[rows] @ vectors.T
        likeness[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        value = np.take_along_axis(likeness, near, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        near, value = np.take_along_axis(near, order, 1), np.take_along_axis(value, order, 1)
        between = np.einsum("ijk,ilk->ijl", vectors[near], vectors[near], optimize=True)
        chosen = np.zeros(near.shape, bool)
        for k in range(width):
            chosen[:, k] = ~((between[:, k] > value[:, k, None]) & chosen).any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        links[rows, : order.shape[1]] = np.take_along_axis(near, order, 1)
    # Links back, as many as there is room for, the strongest first.
    source, target = np.repeat(np.arange(n), LINKS), links[:, :LINKS].reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((np.tile(np.arange(LINKS), n)[: len(source)], target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS
    links[target[fits], LINKS + place[fits]] = source[fits]
    return np.where(links >= 0, members[links], -1).astype(np.int32)


def build_levels(units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The graphs of a shard, the lowest first: members and their links."""
    order, levels, n = np.random.default_rng(len(units)).permutation(len(units)), [], len(units)
    while n:
        members = np.sort(order[:n]).astype(np.int32)
        levels.append((members, graph(units, members)))
        n = n // LEVEL_SHARE
    return levels


def search(units: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, wanted: int) -> np.ndarray:
    """Places of about the ``wanted`` nearest vectors to each query, the
    nearest first, -1 where there are fewer. All queries move in step."""
    everyone = np.arange(len(queries))
    found = np.full((len(queries), 1), levels[-1][0][0], np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        members, links = levels[depth]
        width = max(SEARCH_WIDTH, 2 * wanted) if depth == 0 else LINKS
        pool = found[:, :width]
        value = np.where(pool >= 0, np.einsum("qd,qkd->qk", queries, units[pool]), -3)
        done = pool < 0
        seen = np.zeros((len(queries), len(units) + 1), bool)
        seen[everyone[:, None], pool] = True
        seen[:, -1] = True
        active = everyone
        while len(active):
            open_value = np.where(done[active], -9, value[active])
            step = np.argsort(-open_value, axis=1, kind="stable")[:, :STEP_NODES]
            useful = np.take_along_axis(open_value, step, 1) > -9
            going = useful.any(axis=1)
            active, step, useful = active[going], step[going], useful[going]
            if not len(active):
                break
            done[active[:, None], step] = True
            at = np.searchsorted(members, np.take_along_axis(pool[active], step, 1))
            new = np.where(useful[:, :, None], links[np.minimum(at, len(members) - 1)], -1).reshape(len(active), -1)
            new = np.where(seen[active[:, None], new], -1, new)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[active[:, None], new] = True
            gained = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[active], units[new], optimize=True), -3)
            all_nodes = np.concatenate([pool[active], new], axis=1)
            all_values = np.concatenate([value[active], gained], axis=1)
            all_done = np.concatenate([done[active], new < 0], axis=1)
            best = np.argsort(-all_values, axis=1, kind="stable")[:, :width]
            if best.shape[1] > pool.shape[1]:
                more = ((0, 0), (0, best.shape[1] - pool.shape[1]))
                pool, value, done = np.pad(pool, more, constant_values=-1), np.pad(value, more, constant_values=-3), np.pad(done, more, constant_values=True)
            pool[active[:, None], np.arange(best.shape[1])] = np.take_along_axis(all_nodes, best, 1)
            value[active[:, None], np.arange(best.shape[1])] = np.take_along_axis(all_values, best, 1)
            done[active[:, None], np.arange(best.shape[1])] = np.take_along_axis(all_done, best, 1)
        found = np.take_along_axis(pool, np.argsort(-value, axis=1, kind="stable"), 1)
    return found[:, :wanted]


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different vector once, with its ``copies`` smallest ids (-1 where
    there are fewer): more of them can't be among the nearest."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 4}").reshape(-1), return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(same[order], same[order])
    named = np.full((len(first), copies), -1, np.int64)
    kept = place < copies
    named[same[order][kept], place[kept]] = ids[order][kept]
    return named, vectors[first]


def build_shards(vectors: DataFrame, length: int, copies: int) -> DataFrame:
    """One packed row for each shard: its vectors, their ids and the graphs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            named, rows = distinct_vectors(np.asarray(whole["vec_id"]), matrix(whole["embedding"].chunk(0), length), copies)
            levels = build_levels(directions(rows).astype(np.float32))
            packed = [TaskContext.get().partitionId(), named.tobytes(), rows.tobytes(), [m.tobytes() for m, _ in levels], [k.tobytes() for _, k in levels]]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(packed, (pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())))], ["shard", "ids", "vectors", "members", "links"])

    parts = max(1, -(-vectors.count() // SHARD_ROWS))
    return vectors.repartition(parts, F.xxhash64("vec_id", "embedding")).mapInArrow(build, "shard int, ids binary, vectors binary, members array<binary>, links array<binary>")


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """The nearest other vectors of each query row, found in all shards.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; equal scores go by the smaller vec_id. Rows that share the
    query's id are no answers to it. Vectors that are null or zero or hold
    null or non-finite values take no part, nor do rows without an id.
    """
    scratch = Scratch(spark, "neighbours")
    usable, length = usable_vectors(vectors)
    shards = scratch.save(build_shards(usable, length, nearest + 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                packed = np.asarray(part["vec_id"], np.int64).tobytes(), matrix(part["embedding"], length).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in packed], ["query_ids", "queries"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries, own = (directions(np.frombuffer(row[c], np.float32).reshape(-1, length)) for c in ("queries", "vectors"))
                named = np.frombuffer(row["ids"], np.int64).reshape(-1, nearest + 1)
                levels = [(np.frombuffer(m, np.int32), np.frombuffer(k, np.int32).reshape(-1, 2 * LINKS)) for m, k in zip(row["members"], row["links"])]
                found = search(own.astype(np.float32), levels, queries.astype(np.float32), 2 * nearest + 2)
                scores = np.einsum("qd,qkd->qk", queries, own[found])
                ids = np.where(found[:, :, None] >= 0, named[found], -1).reshape(len(queries), -1)
                scores = np.repeat(scores, nearest + 1, axis=1)
                scores[(ids < 0) | (ids == query_ids[:, None])] = -np.inf
                best = np.lexsort((ids, -scores), axis=1)[:, :nearest]
                query, score, ids = np.repeat(query_ids, best.shape[1]), np.take_along_axis(scores, best, 1).reshape(-1), np.take_along_axis(ids, best, 1).reshape(-1)
                real = np.isfinite(score)
                yield pa.RecordBatch.from_arrays([pa.array(query[real]), pa.array(ids[real]), pa.array(score[real])], ["query_id", "vec_id", "score"])

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0])))
    asked = usable.join(vectors.filter(is_query).select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    blocks = asked.dropDuplicates(["vec_id"]).mapInArrow(pack, "query_ids binary, queries binary")
    found = blocks.select("*", everywhere.alias("shard")).join(shards, "shard").mapInArrow(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding."""
    return nearest_vectors(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
