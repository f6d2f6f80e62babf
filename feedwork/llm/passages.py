"""Passages that documents share, word for word or with small changes.

Each text gives seeds: hashes of a few words in a row, the smallest of every
window, so that equal passages give equal seeds. A seed is matched with the
earliest document that has it, never with all, and a document's matches with
one such source are chained: in the same order on both sides, each gap at a
cost, the best predecessor found by a Fenwick tree. The words of both sides
are then aligned along the chain, which gives the passage its exact ends.

The first documents with the single seeds of a passage may all be others than
those that hold it whole. So runs of as many words as a passage needs are looked
up too, and the first document that has such a run is a source as well; the
words of the run are further matches to chain. Equal runs have equal seeds, so
only runs whose seeds other documents have too are looked up.

A changed passage may have no such run. So where two seeds near each other lie in
no passage yet, the words around them are compared with those of every earlier
document that has both, and one with the most equal words is a source. The time
for this grows with the square of the documents that share such a pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch
from feedwork.llm.set_join import whole_groups
from feedwork.llm.words import grams, word_slices
from feedwork.sources.tables import read_table

LEAST_WORDS = 50
LEAST_ALIKE = 0.8
SEED_WORDS = 6
WINDOW = 16
GAP_COST = 0.15
# Matches along a run of equal words lie so many words apart.
STEP = 8
# How far beyond a chain's ends its passage is looked for.
MARGIN = 200
MISMATCH = -3
# Seeds that lie fewer words apart are looked up together.
NEAR = 40
WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def window_extremes(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest value of every window, in doubling steps."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a text's seeds. Where the same few words come
    again and again, one seed in every window is kept."""
    found = grams(hashes, SEED_WORDS)
    width = min(WINDOW, len(found))
    if not width:
        return found, np.zeros(0, np.int64)
    least = window_extremes(found, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(window_extremes(padded, width, np.maximum) == found)
    new = np.append(True, found[chosen[1:]] != found[chosen[:-1]])
    window = (chosen - np.maximum.accumulate(np.where(new, chosen, 0))) // width
    chosen = chosen[new | np.append(True, window[1:] != window[:-1])]
    return found[chosen], chosen


def chains(own: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Chains of at least two matches, given by their places on both sides.
    Text that repeats a few words on and on may match one source place many
    times over; one of these matches is then a chain by itself wherever the
    last one's reach ends.

    A chain's value is the words its seeds hold less a cost for every word
    between them on either side. The part of the cost that depends on the
    predecessor alone is kept in a Fenwick tree over the other side.
    """
    order = np.lexsort((-other, own))
    place = np.unique(other, return_inverse=True)[1] + 1
    n = int(place.max())
    tree = [(-np.inf, -1)] * (n + 1)
    value, before = np.zeros(len(own)), np.full(len(own), -1)
    for i in order.tolist():
        travelled = GAP_COST * float(own[i] + other[i])
        best, k = (-np.inf, -1), int(place[i]) - 1
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - travelled
        value[i] = SEED_WORDS + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        entry, k = (value[i] + travelled, i), int(place[i])
        while k <= n:
            tree[k] = max(tree[k], entry)
            k += k & -k
    used, found = np.zeros(len(own), bool), []
    for i in np.argsort(-value, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if len(chain) > 1:
            found.append(np.array(chain[::-1]))
    chained = {int(p) for c in found for p in place[c]}
    again, times = np.unique(place, return_counts=True)
    for p in again[times > 2].tolist():
        if p not in chained:
            same = order[place[order] == p]
            found += [same[k : k + 1] for k in np.unique(own[same] // MARGIN, return_index=True)[1]]
    return found


def reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word sequences stay alike from their start, and how many
    words are equal up to there."""
    n = min(len(a), len(b))
    equal = a[:n] == b[:n]
    total = np.cumsum(np.where(equal, 1, MISMATCH))
    best = int(np.argmax(total)) + 1 if n and total.max() > 0 else 0
    return best, int(equal[:best].sum())


def equal_between(x: np.ndarray, y: np.ndarray) -> int:
    """Equal words of two stretches that start alike."""
    if len(x) == len(y):
        return int((x == y).sum())
    n = min(len(x), len(y))  # words were put in or left out: compare from both ends
    head, tail = (int(np.argmin(np.append(p == q, False))) for p, q in ((x[:n], y[:n]), (x[::-1][:n], y[::-1][:n])))
    return min(n, head + tail)


def align(own: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain of matches at ``a`` and ``b``: start and end
    on both sides, and the number of equal words. The chain is cut where more
    words differ than a passage may hold; each part then reaches as far as
    the texts stay alike."""
    gaps = [(equal_between(own[a[i] : a[i + 1]], other[b[i] : b[i + 1]]), max(a[i + 1] - a[i], b[i + 1] - b[i])) for i in range(len(a) - 1)]
    cuts = [i + 1 for i, (equal, length) in enumerate(gaps) if length - equal > (1 - LEAST_ALIKE) * LEAST_WORDS]
    found = []
    for i, j in zip([0, *cuts], [*cuts, len(a)]):
        back, more = reach(own[: a[i]][::-1], other[: b[i]][::-1])
        on, last = reach(own[a[j - 1] :], other[b[j - 1] :])
        found.append((a[i] - back, a[j - 1] + on, b[i] - back, b[j - 1] + on, sum(equal for equal, _ in gaps[i : j - 1]) + more + last))
    return found


def seed_matches(scratch: Scratch, texts: DataFrame) -> DataFrame:
    """Each place of a seed that several documents have, and the seed's place in
    the first of them, which may be the document itself."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                found = [seeds(words.hashes[a:b]) for a, b in zip(words.rows, words.rows[1:])]
                ids = np.repeat(np.asarray(batch["doc_id"])[words.first : words.last], [len(p) for _, p in found])
                hashes, places = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(hashes.view(np.int64))], ["doc_id", "place", "seed"])

    found = scratch.save(texts.mapInArrow(find, "doc_id long, place int, seed long"))
    firsts = found.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.filter("first.doc_id < last").select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("source_place"))
    return scratch.save(found.join(firsts, "seed").select("doc_id", "source_id", "place", "source_place"))


def likely_runs(hashes: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """Places where ``length`` words begin that another document may have in a
    row too, given the places of the ``shared`` seeds.

    A seed is the least of some window. If that window lies within the run, the
    seed is one in every text with the run. This holds for all seeds that are a
    window's width away from both ends, and for at least one seed anywhere.
    """
    places = np.arange(max(0, len(hashes) - length + 1))
    last = length - SEED_WORDS  # the run's last seed may begin here
    if not len(places) or last + 1 < WINDOW:
        return places
    chosen = seeds(hashes)[1]
    known = np.isin(chosen, shared)
    counts = lambda at: np.append(0, np.cumsum(np.bincount(at, minlength=len(hashes))))
    held, strange = counts(chosen[known]), counts(chosen[~known])
    likely = held[places + last + 1] > held[places]
    inner, outer = places + WINDOW - 1, places + last - WINDOW + 2
    if outer[0] > inner[0]:
        likely &= strange[outer] == strange[inner]
    return places[likely]


def run_matches(texts: DataFrame, matches: DataFrame, length: int) -> DataFrame:
    """Each place where ``length`` words begin that an earlier document has in
    a row too, and their place in the first such document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                ids, shared = np.asarray(batch["doc_id"]), batch["shared"]
                runs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for row, a, b in zip(range(words.first, words.last), words.rows, words.rows[1:]):
                    hashes = words.hashes[a:b]
                    places.append(likely_runs(hashes, np.asarray(shared[row].values), length))
                    runs.append(grams(hashes, length)[places[-1]] if len(places[-1]) else runs[0])
                ids = np.repeat(ids[words.first : words.last], [len(p) for p in places[1:]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs).view(np.int64)), pa.array(ids), pa.array(np.concatenate(places), pa.int32())], ["run", "doc_id", "place"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # the first holder of the last run so far
        for batch in batches:
            run, ids, place = (np.concatenate([h, np.asarray(batch[c], np.int64)]) for h, c in zip(held, ("run", "doc_id", "place")))
            if not len(run):
                continue
            new = np.append(True, run[1:] != run[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))
            later = np.flatnonzero(ids != ids[first])
            held = [x[first[-1] :][:1] for x in (run, ids, place)]
            columns = [pa.array(ids[later]), pa.array(ids[first[later]]), pa.array(place[later], pa.int32()), pa.array(place[first[later]], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_id", "place", "source_place"])

    shared = matches.groupBy(F.col("doc_id").alias("seeded_id")).agg(F.collect_list("place").alias("shared"))
    runs = texts.join(shared, F.col("doc_id") == F.col("seeded_id")).select("doc_id", "text", "shared").mapInArrow(find, "run long, doc_id long, place int")
    return runs.repartition("run").sortWithinPartitions("run", "doc_id", "place").mapInArrow(match, "doc_id long, source_id long, place int, source_place int")


def along_runs(own: np.ndarray, other: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Matches of seeds along the stretches that matching runs of ``length``
    words make up, close enough together to be chained. Of stretches that
    overlap, as in text that repeats itself, only those are kept that are
    needed to cover all words."""
    cuts = np.flatnonzero((np.diff(own) != 1) | (np.diff(other) != 1)) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(own)) - 1
    places, source_places, covered = [], [], -1
    for k, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
        if k + 1 == len(starts) or own[starts[k + 1]] > covered:
            steps = np.append(np.arange(0, own[b] - own[a] + length - SEED_WORDS, STEP), own[b] - own[a] + length - SEED_WORDS)
            places.append(own[a] + steps)
            source_places.append(other[a] + steps)
            covered = int(own[b]) + length
    return np.concatenate(places), np.concatenate(source_places)


def all_matches(own: np.ndarray, other: np.ndarray, whole: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The matches of two documents: of their seeds, and along ``whole`` runs
    where no seed of the same stretch is near."""
    if not whole.any():
        return own, other
    places, source_places = along_runs(own[whole], other[whole], length)
    own, other = own[~whole], other[~whole]
    # Matches of one stretch have the same distance between both sides.
    far = 1 << 32
    known = np.sort((own - other) * far + own)
    keys = (places - source_places) * far + places
    near = np.searchsorted(known, keys + STEP) > np.searchsorted(known, keys - STEP, "right")
    return np.append(own, places[~near]), np.append(other, source_places[~near])


def near_pairs(seeds: DataFrame) -> DataFrame:
    """Any two seeds of a document that are near each other. A pair is open if
    earlier documents have both seeds and no passage is found yet for one."""
    after = Window.partitionBy("doc_id").orderBy("place").rangeBetween(1, NEAR - 1)
    pairs = seeds.withColumn("next", F.collect_list(F.struct("seed", "place", "later", "found")).over(after))
    return pairs.withColumn("next", F.explode("next")).select("doc_id", "seed", F.col("next.seed").alias("next_seed"), F.array("place", "next.place").alias("places"),
                        F.expr("later and next.later and not (found and next.found)").alias("open"))


def words_from(words: pa.Array, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each row the words at the given steps from its place; -1 outside."""
    offsets, data = words.buffers()[1:]
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1] // 2
    place = at[:, None] + steps
    inside = (place >= 0) & (place < np.diff(ends)[:, None])
    return np.where(inside, np.frombuffer(data, np.uint16)[np.where(inside, ends[:-1, None] + place, 0)].astype(np.int32), -1)


def reaches(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``reach`` for many rows at a time."""
    total = np.cumsum(np.where((own == other) & (own >= 0), 1, MISMATCH), axis=1, dtype=np.int32)
    best = np.argmax(total, axis=1)
    most = total[np.arange(len(total)), best]
    length = np.where(most > 0, best + 1, 0)
    return length, np.where(most > 0, (most - MISMATCH * length) // (1 - MISMATCH), 0)


def equal_around(own: pa.Array, other: pa.Array, a: np.ndarray, b: np.ndarray, least_words: int) -> np.ndarray:
    """The equal words of the passage around two seeds, whose places on both
    sides are the columns of ``a`` and ``b``; 0 where it is too short or not alike."""
    steps = np.arange(least_words)
    back, more = reaches(words_from(own, a[:, 0], -1 - steps), words_from(other, b[:, 0], -1 - steps))
    on, last = reaches(words_from(own, a[:, 1], steps), words_from(other, b[:, 1], steps))
    gaps = np.stack([a[:, 1] - a[:, 0], b[:, 1] - b[:, 0]])
    steps, least = np.arange(NEAR), gaps.min(axis=0)
    same = (words_from(own, a[:, 0], steps) == words_from(other, b[:, 0], steps)) & (steps < least[:, None])
    ends = (words_from(own, a[:, 1], -1 - steps) == words_from(other, b[:, 1], -1 - steps)) & (steps < least[:, None])
    run = lambda x: np.logical_and.accumulate(x, axis=1).sum(axis=1)
    between = np.where(gaps[0] == gaps[1], same.sum(axis=1), np.minimum(least, run(same) + run(ends)))
    equal, length = more + between + last, back + gaps + on
    alike = (length[0] >= least_words) & (equal >= LEAST_ALIKE * length.max(axis=0)) & (gaps.max(axis=0) - between <= (1 - LEAST_ALIKE) * LEAST_WORDS)
    return np.where(alike, equal, 0)


def best_sources(group: pa.RecordBatch, least_words: int) -> list[tuple]:
    """For each open pair of seeds, of all earlier documents that have both, one
    with the most equal words around them: its id and places.

    Words at the same distance from the seeds are counted first. Only where they
    can be enough for a passage are both sides aligned, the most equal ones first.
    """
    ids, words, tries = np.asarray(group["doc_id"]), group["words"], 64
    places = np.asarray(group["places"].flatten(), np.int64).reshape(-1, 2)
    at = places - np.asarray(group["skipped"])[:, None]
    steps, gaps = np.arange(least_words), places[:, 1] - places[:, 0]
    around = np.concatenate([words_from(words, at[:, 0], -1 - steps), words_from(words, at[:, 1], steps)], axis=1)
    found = []
    for i in np.flatnonzero(np.asarray(group["open"].to_numpy(zero_copy_only=False), bool)).tolist():
        n = int(np.searchsorted(ids, ids[i]))
        equal = (around[:n] == np.where(around[i] < 0, -2, around[i])).sum(axis=1) + np.minimum(gaps[:n], gaps[i])
        likely = np.flatnonzero(equal >= LEAST_ALIKE * least_words)
        likely = likely[np.argsort(-equal[likely], kind="stable")]
        for k in range(0, len(likely), tries):
            others = likely[k : k + tries]
            own = np.full(len(others), i)
            alike = equal_around(words.take(pa.array(own)), words.take(pa.array(others)), at[own], at[others], least_words)
            if alike.any():
                j = others[np.argmax(alike)]
                found.append((int(ids[i]), int(ids[j]), places[i].tolist(), places[j].tolist()))
                break
    return found


def shared_passages(spark: SparkSession, documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document
    (one with a smaller doc_id) has too, at least four fifths of them equal.

    Passages that are equal word for word are all found. Changed ones are found
    by runs of six equal words, so one whose changes leave few such runs, such
    as every sixth word, may be missed. So may one with words put in or left
    out at several places close together, if others come first for its seeds.

    Returns doc_id, start and end (places of words, the end exclusive),
    source_id, source_start, source_end and equal_words. Words are cut at
    ASCII white space and A-Z lower-cased. A passage that many documents
    share is reported once for each, against the first; where the first
    holders of its parts differ, it may be reported against several. Rows without an id
    and rows without text have no passages; rows that repeat an id are one
    document and are not compared with each other.
    """
    scratch = Scratch(spark, "passages")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["doc_id"]):
            source, own, other = (np.asarray(group[c], np.int64) for c in ("source_id", "place", "source_place"))
            whole = np.asarray(group["whole"].to_numpy(zero_copy_only=False), bool)
            cuts = [0, *(np.flatnonzero(np.diff(source)) + 1), len(source)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                places, source_places = all_matches(own[a:b], other[a:b], whole[a:b], least_words)
                if len(places) > 1:
                    rows += [(int(source[a]), places[c], source_places[c]) for c in chains(places, source_places)]
            if rows:
                sources, places, source_places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group["doc_id"][0].as_py()] * len(rows), pa.int64()), pa.array(sources, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(source_places, pa.list_(pa.int32()))],
                    ["doc_id", "source_id", "places", "source_places"],
                )

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                short = (words.hashes >> np.uint64(48)).astype(np.uint16)
                rows = [short[a:b].tobytes() for a, b in zip(words.rows, words.rows[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first, len(rows)), pa.array(rows, pa.binary())], ["word_id", "all_words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "equal_words"]
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                own, other = (np.frombuffer(r[c], np.uint16) for c in ("words", "source_words"))
                a, b = np.array(r["places"]) - r["skipped"], np.array(r["source_places"]) - r["source_skipped"]
                if a[-1] >= len(own) or b[-1] >= len(other):
                    continue  # another row of the same id
                for start, end, source_start, source_end, equal in align(own, other, a, b):
                    if end - start >= least_words and equal >= LEAST_ALIKE * max(end - start, source_end - source_start):
                        rows.append((r["doc_id"], start + r["skipped"], end + r["skipped"], r["source_id"], source_start + r["source_skipped"], source_end + r["source_skipped"], equal))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["seed", "next_seed"]):
            rows = best_sources(group.combine_chunks().to_batches()[0], least_words)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_id", "places", "source_places"])

    def more_sources(matches: DataFrame, found: DataFrame) -> DataFrame:
        """Two seeds each where no passage is found yet, and their places in the
        earlier document that has the most equal words around both."""
        spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        inside = F.exists("spans", lambda s: (s["start"] <= F.col("place")) & (F.col("place") < s["end"]))
        seeds = scratch.save(matches.join(spans, "doc_id", "left").select(
            "doc_id", "place", F.xxhash64("source_id", "source_place").alias("seed"), F.expr("doc_id <> source_id").alias("later"), F.coalesce(inside, F.lit(False)).alias("found")))
        wanted = scratch.save(near_pairs(seeds.filter("later")).filter("open").select("seed", "next_seed").distinct())
        held = near_pairs(seeds.join(wanted.select(F.explode(F.array("seed", "next_seed")).alias("seed")), "seed", "left_semi")).join(wanted, ["seed", "next_seed"], "left_semi")
        held = with_words(held, "doc_id", "places", "", least_words).repartition("seed", "next_seed").sortWithinPartitions("seed", "next_seed", "doc_id")
        return scratch.save(held.mapInArrow(pick, "doc_id long, source_id long, places array<int>, source_places array<int>"))

    def with_words(chained: DataFrame, id: str, places: str, prefix: str, margin: int = MARGIN) -> DataFrame:
        """Adds the words around each chain, of two bytes each."""
        first = F.greatest(F.get(places, F.lit(0)) - margin, F.lit(0))
        length = F.element_at(places, -1) + 2 * margin - first
        return chained.join(words, F.col(id) == F.col("word_id")).select(
            *chained.columns, first.alias(f"{prefix}skipped"), F.substring("all_words", 2 * first + 1, 2 * length).alias(f"{prefix}words"))

    def passages_along(chained: DataFrame) -> DataFrame:
        both = with_words(with_words(chained, "doc_id", "places", ""), "source_id", "source_places", "source_")
        return both.mapInArrow(compare, "doc_id long, start long, end long, source_id long, source_start long, source_end long, equal_words long")

    words = texts.mapInArrow(shorten, "word_id long, all_words binary")
    matches = seed_matches(scratch, texts)
    every = matches.filter("doc_id <> source_id").withColumn("whole", F.lit(False)).unionByName(
        run_matches(texts, matches, least_words).withColumn("whole", F.lit(True)))
    chained = scratch.save(every.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "place").mapInArrow(
        chain, "doc_id long, source_id long, places array<int>, source_places array<int>"))
    found = scratch.save(passages_along(chained))
    found = found.unionByName(passages_along(more_sources(matches, found)))
    # A passage may be found both ways: leave out what lies inside another one from the same source.
    before = Window.partitionBy("doc_id", "source_id").orderBy("start", F.desc("end"), "source_start").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max("end").over(before)).filter("reached is null or end > reached").drop("reached")


def without_passages(spark: SparkSession, documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the passages that earlier documents have.

    Each passage stays in the first document that has it. Documents of which
    nothing is left are dropped; all others keep their columns. Rows without an
    id or text stay as they are. Of rows that repeat an id, each loses the words
    at the places found in any of them.
    """
    found = shared_passages(spark, documents, least_words).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    cuts = Scratch(spark, "passage_cuts").save(found)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.RecordBatch.from_struct_array(batch["document"])
            texts, names = own["text"].to_pylist(), own.schema.names
            spans = [None if text is None else row for text, row in zip(texts, batch["cuts"].to_pylist())]
            texts = [text if row is None else cut_words(text, [(c["start"], c["end"]) for c in row]) for text, row in zip(texts, spans)]
            own = own.set_column(names.index("text"), "text", pa.array(texts, pa.string()))
            if "n_chars" in names:
                sizes = pa.array([None if row is None else len(text) for text, row in zip(texts, spans)], pa.int64())
                sizes = pc.if_else(pa.array([row is None for row in spans], pa.bool_()), own["n_chars"], sizes.cast(own["n_chars"].type))
                own = own.set_column(names.index("n_chars"), "n_chars", sizes)
            yield own.filter(pa.array([row is None or text.strip(" ") != "" for text, row in zip(texts, spans)], pa.bool_()))

    # The document's columns stay together, whatever their names. Cuts grow with
    # the documents, so they are never sent to every worker.
    whole = documents.select(F.col("doc_id").cast("long").alias("document_id"), F.struct("*").alias("document"))
    both = whole.join(cuts.hint("merge"), F.col("document_id") == F.col("cut_id"), "left")
    return both.select("document", "cuts").mapInArrow(rewrite, documents.schema)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the words in the given spans and the space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        if starts[min(start, len(starts) - 1)] > at:
            kept.append(text[at : starts[start]])
        at = max(at, starts[min(end, len(starts) - 1)])
    return "".join([*kept, text[at:]])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 words or more that documents repeat."""
    return shared_passages(spark, read_table(spark, tables_dir, "documents"))
