"""Counting the tokens of a unigram tokenizer without making them.

A unigram tokenizer cuts a text into the vocabulary pieces whose scores add up
highest. No piece goes on beyond a word's end, so each word is cut by itself
and a text's count is the sum over its words. An Aho-Corasick automaton names
all pieces ending at each letter, and every letter keeps only the best score
up to there and how many pieces it takes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.sources.tables import read_table

# Stands for the space before a word.
SPACE = "▁"
# What a letter without a piece costs more than the worst piece.
UNKNOWN_COST = 10.0
WORDS_KEPT = 400_000


def unigram_vocabulary(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with log probabilities that fall with
    their rank as words' frequencies do. Control and byte pieces and those
    holding a space inside are left out. The folder defaults to
    ``TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    pieces = [p for p in map(model.id_to_piece, usual) if SPACE not in p[1:]]
    total = float(np.log(1 / np.arange(2, len(pieces) + 2)).max() + np.log(np.sum(1 / np.arange(2, len(pieces) + 2))))
    return [(piece, -float(np.log(rank + 2)) - total) for rank, piece in enumerate(pieces)]


class TokenCounter:
    """Counts the pieces of the best cut of each word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_COST
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of pieces of a word that starts with its space mark.

        Letters without a piece of their own are unknown tokens, and
        neighbouring ones become one. Of cuts that score alike, the one whose
        last piece starts earliest is taken, at every letter.
        """
        best, count, odd = [0.0], [0], [False]
        matches = self.pieces.iter(word)
        end, found = next(matches, (-1, None))
        for at in range(len(word)):
            score, pieces, unknown, single = -np.inf, 0, False, False
            while end == at:
                length, gain = found
                single |= length == 1
                if best[at + 1 - length] + gain > score:
                    score, pieces = best[at + 1 - length] + gain, count[at + 1 - length] + 1
                end, found = next(matches, (-1, None))
            if not single and best[at] + self.unknown > score:
                score, pieces, unknown = best[at] + self.unknown, count[at] + (not odd[at]), True
            best.append(score)
            count.append(pieces)
            odd.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        total, known = 0, self.known
        for word in text.split():
            n = known.get(word)
            if n is None:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                n = known[word] = self.count_word(SPACE + word)
            total += n
        return total


@lru_cache(maxsize=2)
def counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One counter for each Python worker, kept between tasks."""
    return TokenCounter(list(vocabulary))


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """The number of unigram tokens of every whole text: doc_id, n_tokens.

    One row for each row given. White space only separates words. Null and
    empty texts have no tokens.
    """
    pieces = tuple(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(pieces)
        for batch in batches:
            found = [own.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts of all documents, for budgets and sampling weights."""
    return count_tokens(read_table(spark, tables_dir, "documents"), unigram_vocabulary(folder))
