"""Ranked search: the best documents for each of a set of query texts.

Terms are runs of letters, digits and characters beyond ASCII. A document's
score for a query is the sum of what its terms add, by how rare a term is
among the documents and how often it occurs in this one. Every task ranks its
documents for all queries and hands on its best ones, so scores are never
collected in one place.

A query is worked through term by term, the rarest first, with a running
score (an accumulator) for each document met so far. Once all the terms left
can't lift a new document to the k-th best running score, no accumulators
are added; those that exist go on to their exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch
from feedwork.llm.words import separators, word_slices
from feedwork.sources.tables import read_table

BEST = 20
# ASCII characters that belong to no term.
BETWEEN = separators(bytes(c for c in range(128) if not chr(c).isalnum()))
# Bytes of query texts that are searched for at once.
QUERY_BYTES = 8 << 20
# Documents ranked at once, and postings they may have.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 1 << 24
POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
RANKED = "item_id long, doc_id long, score long"


@dataclass
class Queries:
    """Queries as places in their common vocabulary of sorted term hashes:
    ``terms`` and how often each stands in its query, from ``starts`` on."""

    items: list[int | None]
    vocabulary: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    starts: np.ndarray


def parsed_queries(items: list[int | None], texts: list[str | None]) -> Queries:
    vocabulary, terms, repeats, starts = np.zeros(0, np.uint64), [], [], [0]
    found = [words.hashes[a:b] for words in word_slices(pa.array(texts, pa.string()), BETWEEN) for a, b in zip(words.rows, words.rows[1:])]
    if found:
        vocabulary = np.unique(np.concatenate(found))
    for hashes in found:
        own, times = np.unique(hashes, return_counts=True)
        terms.append(np.searchsorted(vocabulary, own))
        repeats.append(times)
        starts.append(starts[-1] + len(own))
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Queries(items, vocabulary, joined(terms), joined(repeats), np.array(starts))


def document_postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which terms of the sorted
    ``vocabulary`` it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for words in word_slices(batch["text"], BETWEEN):
                n = words.last - words.first
                place = np.minimum(np.searchsorted(known, words.hashes), max(0, len(known) - 1))
                held = np.flatnonzero(known[place] == words.hashes) if len(known) else np.zeros(0, np.int64)
                rows = np.searchsorted(words.rows, held, "right") - 1
                pairs, counts = np.unique(rows * max(1, len(known)) + place[held], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(n + 1) * max(1, len(known))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % max(1, len(known)), counts)]
                own = batch["doc_id"].slice(words.first, n)
                yield pa.RecordBatch.from_arrays([own, pa.array(np.diff(words.rows)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, POSTINGS)


@dataclass
class Block:
    """Postings of some documents, by term: ``docs`` and what the term adds to
    each one's score, from ``starts`` on; ``most`` is the largest of these."""

    ids: np.ndarray
    docs: np.ndarray
    adds: np.ndarray
    starts: np.ndarray
    most: np.ndarray

    def accumulate(self, terms: np.ndarray, repeats: np.ndarray, k: int, sums: np.ndarray) -> np.ndarray:
        """Add up ``sums``, all 0 before, for terms given rarest first, and
        return the documents that were met."""
        bounds = repeats * self.most[terms]
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        met, adding = np.zeros(0, np.int64), True
        for i, term in enumerate(terms):
            # A document met from here on could at most have the sum of the terms
            # left; the others have at most that of the terms before.
            if adding and len(met) >= k and left[i] < left[0] - left[i]:
                adding = left[i] >= np.partition(sums[met], -k)[-k]
            span = slice(self.starts[term], self.starts[term + 1])
            docs, adds = self.docs[span], self.adds[span] * repeats[i]
            known = sums[docs] > 0
            if adding:
                met = np.append(met, docs[~known & (adds > 0)])
                sums[docs] += adds
            else:
                sums[docs[known]] += adds[known]
        return met

    def best(self, queries: Queries, frequency: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query with its ``k`` best documents and their scores."""
        sums = np.zeros(len(self.ids), np.int64)
        for q, (a, b) in enumerate(zip(queries.starts, queries.starts[1:])):
            order = a + np.argsort(frequency[queries.terms[a:b]], kind="stable")
            order = order[self.most[queries.terms[order]] > 0]
            met = self.accumulate(queries.terms[order], queries.repeats[order], k, sums)
            scores = sums[met]
            sums[met] = 0
            if len(met) > k:
                keep = scores >= np.partition(scores, -k)[-k]
                met, scores = met[keep], scores[keep]
            first = np.lexsort((self.ids[met], -scores))[:k]
            yield q, self.ids[met[first]], scores[first]


def block_of(ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray,
             weights: np.ndarray, n_documents: int, n_terms: int) -> Block:
    """Postings of documents turned round, with what each adds to a score."""
    docs = np.repeat(np.arange(len(ids)), np.diff(ends))
    order = np.argsort(terms, kind="stable")
    docs, terms, counts = docs[order], terms[order], counts[order].astype(np.int64)
    length = 75 + 25 * sizes * n_documents // max(1, n_terms)
    adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    most = np.zeros(len(weights), np.int64)
    held = np.flatnonzero(np.diff(starts))
    if len(held):
        most[held] = np.maximum.reduceat(adds, starts[held])
    return Block(ids, docs, adds, starts, most)


def query_groups(queries: DataFrame, size: int) -> Iterator[Queries]:
    """The queries in groups whose texts have about ``size`` bytes at most."""
    items, texts, held = [], [], 0
    for row in queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        items.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"] or "")
        if held >= size:
            yield parsed_queries(items, texts)
            items, texts, held = [], [], 0
    if items:
        yield parsed_queries(items, texts)


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int = BEST,
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for each query text.

    ``queries`` holds item_id and text, ``documents`` doc_id and text. Returns
    item_id, rank (from 1), doc_id and score, for documents with a score above
    0; equal scores rank by doc_id. Null and empty texts have no terms, so such
    a query has no result and such a document counts for nothing. Rows that
    repeat a doc_id are documents of their own; those without one count in the
    statistics but aren't returned. Rows that repeat an item_id are one query
    with the terms of all of them, and rows without one are left out.
    """
    asked = queries.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_list(F.col("text").cast("string"))), "\n").alias("text"))
    found = None
    for group in query_groups(asked, query_bytes):
        ranked = rank_for(spark, documents, group, k)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def rank_for(spark: SparkSession, documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents for each query of one group."""
    postings = Scratch(spark, "ranking").save(document_postings(documents, queries.vocabulary))
    totals = postings.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[term] = held
    n_documents, n_terms = totals["documents"], totals["terms"]
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    shared = spark.sparkContext.broadcast((queries, frequency, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, frequent, weighted = shared.value
        for ids, sizes, ends, terms, counts in blocks(batches):
            block = block_of(ids, sizes, ends, terms, counts, weighted, n_documents, n_terms)
            best = list(block.best(own, frequent, k))
            items = [own.items[q] for q, docs, _ in best for _ in docs]
            columns = [np.concatenate([part[i] for part in best]) for i in (1, 2)] if best else [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    ranked = postings.filter("doc_id is not null and size(terms) > 0").mapInArrow(rank, RANKED)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """A task's postings in blocks of a bounded number of documents: ids,
    numbers of terms, where each document's postings end, terms and counts."""
    held, documents, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        documents += len(batch)
        postings += len(batch["terms"].flatten())
        if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
            yield one_block(held)
            held, documents, postings = [], 0, 0
    if held:
        yield one_block(held)


def one_block(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    joined = lambda name: np.concatenate([np.asarray(b[name]) for b in batches])
    flat = lambda name: np.concatenate([np.asarray(b[name].flatten()) for b in batches])
    lengths = np.concatenate([np.asarray(b["terms"].value_lengths()) for b in batches])
    return joined("doc_id"), joined("n_terms"), np.append(0, np.cumsum(lengths)), flat("terms"), flat("counts")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
