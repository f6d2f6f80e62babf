"""Near-duplicate texts by the Jaccard likeness of their word shingles.

The join itself runs over prefix trees. In a tree, shingle sets are sorted by
one order of all shingles, so near copies share most of their way from the
root; a traversal counts the overlap of a shared stretch once for all sets
below it and leaves out subtrees too short to reach the required overlap.

Only sets that might be alike need to meet in one tree. Alike sets have several
keys from their lowest shingles in common (see ``low_keys``), and at least one
of these is among the rarest that each of them shares with others. Sets are drawn
into one family by such rare shingles alone, so lines and passages that many
texts repeat don't tie strangers together. Each family gets its trees.

Large families are cut into blocks. Their sets are dealt to blocks twice, in
different ways, and joined within these: sets that have many near copies then
hang together already, though each was sent out only twice. What is left are
sets that share a rare shingle with one they aren't linked with. These alone
are drawn into families again, and every pair of their blocks is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.llm.components import connected_components, merged_links
from feedwork.llm.scratch import Scratch
from feedwork.llm.words import grams, mix, word_slices
from feedwork.sources.tables import read_table

# A block holds about so many sets, or fewer if these have more shingles.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 19
# Shingles of fewer words recur in unrelated texts by chance.
PAIRED_BELOW = 5
SEEDS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer than
    ``width`` words is one shingle, one without words has none."""
    for words in word_slices(texts):
        found = grams(words.hashes, width)
        for a, b in zip(words.rows, words.rows[1:]):
            yield np.unique(found[a : b - width + 1] if b - a >= width else grams(words.hashes[a:b], b - a) if b > a else found[:0])


def low_keys(shingles: np.ndarray, percent: int, paired: bool) -> tuple[np.ndarray, int]:
    """Keys from the lowest shingles of a sorted set, and how many of them an
    alike set has among its own at least (for a likeness of 70 percent or more).

    A set of n shingles has at most ``spare`` that an alike one lacks. So its
    lowest spare + k contain k of the common ones, the same k for both sets.
    Here k grows with the set, and the smallest partner has the smallest k.

    ``paired`` keys are made of two shingles that are neighbours in the sorted
    set, which strangers hardly ever have in common. A shingle that only one of
    the sets has parts one pair of neighbours; of those that both might have,
    k are left among the lowest 2 * spare + k + 2 shingles.
    """
    def spare(n: int) -> int:
        return n * (100 - percent) // 100

    n = len(shingles)
    more = spare(n) // 2 + 1
    common = spare(-(-n * percent // 100)) // 2 + 1
    if paired:
        return grams(shingles[: 2 * spare(n) + more + 2], 2), common
    return shingles[: spare(n) + more], common


def alike_in_trees(stored: list[np.ndarray], probes: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a stored set and a probe with a Jaccard
    likeness of at least ``percent``, found in a prefix tree of the stored."""
    # The most frequent shingles come first, so that the sets share long ways.
    known, at, counts = np.unique(np.concatenate(stored), return_inverse=True, return_counts=True)
    rank = np.empty(len(known), np.int64)
    rank[np.lexsort((known, -counts))] = np.arange(len(known))
    ways = [np.sort(w) for w in np.split(rank[at], np.cumsum([len(s) for s in stored])[:-1])]
    order = sorted(range(len(ways)), key=lambda i: ways[i].astype(">u4").tobytes())
    ways = [ways[i] for i in order]
    lengths = np.array([len(w) for w in ways])
    shared = [0]
    for a, b in zip(ways, ways[1:]):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared.append(int(differ[0]) if len(differ) else n)
    shared = np.array(shared)
    # For each shingle of the tree, the probes that hold it.
    sizes = np.array([len(p) for p in probes])
    probed, holder = np.concatenate(probes), np.repeat(np.arange(len(probes)), sizes)
    place = np.minimum(np.searchsorted(known, probed), len(known) - 1)
    present = known[place] == probed
    token, holder = rank[place[present]], holder[present]
    by_token = np.argsort(token, kind="stable")
    holder, starts = holder[by_token], np.searchsorted(token[by_token], np.arange(len(known) + 1))

    def overlap_on(stretch: np.ndarray) -> np.ndarray:
        n = starts[stretch + 1] - starts[stretch]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.bincount(holder[np.repeat(starts[stretch], n) + inside], minlength=len(probes))

    found_a, found_b = [], []
    stack = [(0, len(ways), 0, np.zeros(len(probes), np.int64))]
    while stack:
        first, last, depth, overlap = stack.pop()
        fork = int(shared[first + 1 : last].min()) if last - first > 1 else int(lengths[first])
        overlap = overlap + overlap_on(ways[first][depth:fork])
        below = lengths[first:last]
        # Likeness >= p needs overlap * (100 + p) >= p * (both sizes added).
        hopeful = (overlap + below.max() - fork) * (100 + percent) >= percent * (sizes + below.min())
        if not hopeful.any():
            continue
        ended = first + int(np.searchsorted(-(below == fork).astype(int), 0)) if below[0] == fork else first
        for i in range(first, ended):
            alike = np.flatnonzero(overlap * (100 + percent) >= percent * (sizes + lengths[i]))
            found_a.append(np.full(len(alike), order[i]))
            found_b.append(alike)
        if ended < last:
            cuts = [ended, *(ended + 1 + np.flatnonzero(shared[ended + 1 : last] == fork)), last]
            stack += [(a, b, fork, overlap) for a, b in zip(cuts, cuts[1:])]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys``, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [np.asarray(batch[k]) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if batch.num_rows else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def rare_keys(scratch: Scratch, sets: DataFrame) -> DataFrame:
    """The keys that draw sets together: doc_id, keys. Alike sets have one in common.

    Of the low keys that a set shares with any other, ``needed`` are common
    with each alike set. Counted from the rarest, the first of these comes
    before the last needed - 1, for both sets alike.
    """
    keys = sets.select("doc_id", "needed", F.explode("low").alias("key"))
    shared = scratch.save(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    ranked = keys.join(shared, "key").groupBy("doc_id", "needed").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"))
    rarest = F.slice("found", F.lit(1), F.size("found") - F.col("needed") + 1)
    return scratch.save(ranked.filter("size(found) >= needed").select("doc_id", rarest["key"].alias("keys")))


def families(scratch: Scratch, drawn: DataFrame) -> DataFrame:
    """Sets that are connected by common keys: doc_id, family."""
    drawn = drawn.select("doc_id", F.explode("keys").alias("key"))
    firsts = drawn.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("key", "first")
    links = drawn.join(firsts, "key").filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    return connected_components(scratch, links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def still_apart(drawn: DataFrame, components: DataFrame) -> DataFrame:
    """The sets of ``drawn`` with those of their keys that sets of several
    components hold."""
    held = drawn.join(components.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "component", F.explode("keys").alias("key"))
    keys = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return held.join(keys.select("key"), "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def dealt_twice() -> Column:
    """A set's place in its family for each of two ways to deal out the sets,
    or its only place where there is one block."""
    blocks = F.col("blocks")

    def place(way: Column) -> Column:
        block = (way * blocks + F.pmod(F.xxhash64("doc_id", way), blocks)).cast("int")
        return F.struct(block.alias("low"), block.alias("high"), block.alias("block"))

    return F.transform(F.sequence(F.lit(0), F.least(blocks - 1, F.lit(1))), place)


def with_every_block() -> Column:
    """A set's places for meeting the sets of each block of its family."""
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    place = lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("block"))
    return F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), place)


def join_alike(spark: SparkSession, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Link all texts whose shingle sets have at least the given likeness.

    Returns one row for each doc_id: n_shingles and component_id, the
    smallest doc_id reachable by links, its own included. Words are cut at
    ASCII white space and A-Z lower-cased. Null texts and texts without words
    have no shingles and link with nothing. Rows without an id are left out.
    Rows that repeat an id are one document: n_shingles is the largest of
    theirs, and a link of any of them is its link. A ``percent`` below 70 is
    refused: texts so little alike may have no key in common.
    """
    if percent < 70:
        raise ValueError(f"percent is {percent}; links are complete from 70 on only")
    scratch = Scratch(spark, "set_join")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, low, needed = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                digests.append(np.array([mix(shingles ^ s).sum() for s in SEEDS], np.uint64).tobytes())
                lowest, common = low_keys(shingles, percent, width < PAIRED_BELOW)
                low.append(lowest.view(np.int64))
                needed.append(common)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(low, pa.list_(pa.int64())), pa.array(needed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "low", "needed"])

    sets = scratch.save(texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, low array<long>, needed int"))
    sizes = sets.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest")).alias("set"), F.count("*").alias("texts")).select("doc_id", "texts", "set.*")
    # Equal sets go into the trees once, under the smallest id.
    held = sets.filter("n_shingles > 0").select("doc_id", "digest")
    classes = scratch.save(held.groupBy("digest").agg(F.min("doc_id").alias("class")))
    single = sets.join(classes.hint("merge"), F.col("doc_id") == F.col("class"), "left_semi")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch["text"], width)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["family", "low", "high"]):
            ids, block = np.asarray(group["doc_id"]), np.asarray(group["block"])
            held = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            a, b = (np.flatnonzero(block == group[side][0].as_py()) for side in ("low", "high"))
            if len(a) and len(b):
                x, y = alike_in_trees([held[i] for i in a], [held[i] for i in b], percent)
                nodes, roots = merged_links(ids[a[x]], ids[b[y]])
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])

    def joined(drawn: DataFrame, places: Column, few: bool = False) -> tuple[DataFrame, DataFrame]:
        """The members of the families that ``drawn`` makes, and the links
        found between those that meet in one of their ``places``. Where members
        may be ``few``, their texts are looked up without moving all others."""
        members = families(scratch, drawn).join(sizes.select("doc_id", "n_shingles"), "doc_id")
        blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
        counts = members.groupBy("family").agg(blocks.alias("blocks"))
        members = scratch.save(members.join(counts, "family").select("doc_id", "family", "blocks", places.alias("places")))
        # Members grow with the texts, so they are sent to every worker only if Spark finds them few.
        wanted = members.drop("blocks")
        loaded = texts.join(wanted if few else wanted.hint("merge"), "doc_id").mapInArrow(
            load, "doc_id long, family long, places array<struct<low int, high int, block int>>, shingles binary")
        met = loaded.select("family", "doc_id", "shingles", F.inline("places"))
        by_place = met.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        return members, by_place.mapInArrow(compare, "a long, b long")

    drawn = rare_keys(scratch, single)
    members, links = joined(drawn, dealt_twice())
    # An id with several texts holds their classes together.
    repeated = held.join(sizes.filter("texts > 1").select("doc_id"), "doc_id").join(classes, "digest")
    components = connected_components(scratch, links.unionByName(repeated.select(F.col("doc_id").alias("a"), F.col("class").alias("b"))))
    large = members.filter("blocks > 1").select("doc_id")
    apart = scratch.save(still_apart(drawn.join(large, "doc_id"), components))
    if not apart.isEmpty():
        _, more = joined(apart, with_every_block(), few=True)
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(scratch, more.unionByName(known))
    components = components.withColumnRenamed("node", "class")
    described = sizes.join(classes, "digest", "left").join(components, "class", "left")
    return described.select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 90 percent."""
    return join_alike(spark, read_table(spark, tables_dir, "documents"), width=3, percent=90)
