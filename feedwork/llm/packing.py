"""Packing tokenized documents into as few fixed-length sequences as possible.

How full sequences can get depends only on how many pieces there are of each
length, and there are at most as many lengths as a sequence has places. The
driver therefore packs that small histogram, whatever the number of
documents: each step fills one sequence and repeats it as often as the counts
allow. The pieces then look up their places by their rank among the pieces of
the same length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.llm.bpe import byte_alphabet, tokenizer_file
from feedwork.llm.scratch import Scratch
from feedwork.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
# How byte-level vocabularies of this kind split text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
LEAST_SHARES = 64
SHARE_ROWS = 100_000


@lru_cache(maxsize=2)
def load_byte_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file as ranked merges, one for each worker."""
    spec, alphabet = json.loads(tokenizer_json), byte_alphabet()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, token)): number for token, number in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start and the last one ends. Only the
    first piece may be shorter than ``capacity``."""
    first = tokens % capacity or min(tokens, capacity)
    return [0, *range(first, tokens + 1, capacity)]


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document's token ids, an end id after the last.

    A null or empty text is a piece holding the end id alone. Repeated rows
    and null ids give pieces of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_byte_encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                points = cut_points(len(ids), capacity)
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(points, points[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences from a histogram of piece lengths.

    Each sequence is filled greedily, the longest piece that fits first. Then
    its shortest piece gives way to two unused pieces if these leave less
    room. Returns the lengths in each kind of sequence, longest first, and
    how many sequences of that kind there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    filled = []
    while left.any():
        free, room, chosen = left.copy(), capacity, []
        while len(fitting := np.flatnonzero(free[: room + 1])):
            chosen.append(int(fitting[-1]))
            free[chosen[-1]] -= 1
            room -= chosen[-1]
        if room and len(chosen) > 1:
            shortest = chosen[-1]
            space = room + shortest
            # The longest unused length up to each size, as the pair's second piece.
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            first = np.flatnonzero(free[: space + 1])
            second = longest[space - first]
            alone = (second == first) & (free[first] < 2)
            second[alone] = longest[first[alone] - 1]
            if len(first) and (first + second).max() > shortest:
                best = int(np.argmax(first + second))
                chosen[-1:] = [int(x) for x in (first[best], second[best]) if x]
        chosen.sort(reverse=True)
        uses = Counter(chosen)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        filled.append((chosen, times))
    return filled


def places(filled: list[tuple[list[int], int]]) -> np.ndarray:
    """For runs of equally long pieces: length, first rank, first sequence
    and offset, sorted by length and rank."""
    runs, ranks, sequence = [], Counter(), 0
    for lengths, times in filled:
        offset = 0
        for length in lengths:
            runs.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to stored pieces (see ``token_pieces``).

    Ranks are taken within shares of each length, so that a length which a
    third of all pieces have is ranked by many tasks.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = places(best_two_fit(counts, capacity))
    shares = max(LEAST_SHARES, sum(counts.values()) // SHARE_ROWS)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    starts = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = shared.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "share"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            run = runs[np.searchsorted(order, batch["length"].to_numpy() << 44 | rank, "right") - 1]
            own = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*own.schema.names, "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, (F.col("rank") + F.col("earlier")).alias("rank")).mapInArrow(place, PLACED)


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_json: str,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and place each piece in a sequence.

    One row for each piece: its document, number, first token and length, a
    checksum of its ids, and its sequence and offset there. An empty table
    gives no rows.
    """
    pieces = Scratch(spark, "packing").save(token_pieces(documents, tokenizer_json, capacity, end_id))
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", folder))
