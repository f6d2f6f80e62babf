"""Byte-pair encoding in independent fragments.

Two neighbouring bytes that no vocabulary token holds side by side can never
end up in one token, whatever is merged around them. A text can therefore be
cut at every such pair, its fragments encoded on their own and the ids
concatenated. The end of a word is one of these cuts: it is written as a
marker byte after the word's last letter, and no token goes on after it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwork.sources.tables import read_table

WORD_END = "\x01"
CUT = "\x02"
MARKERS = regex.compile(f"[{WORD_END}{CUT}]")
# Printable Latin text: already composed, and lower-cased letter by letter.
PLAIN = regex.compile(r"[\t\n\r\x20-\x7e\xa1-įı-ňŊ-ž‐-‧]*")
ENCODED = "doc_id long, token_ids array<int>, decoded string"
BATCH_TOKENS = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others
    take the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentEncoder:
    """Encodes texts as a tokenizer file with word ends describes.

    The file's ids must rise in merge order, as trained vocabularies have
    them, since the merge with the lowest id goes first.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        spec |= {"truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {}
        for token, number in model["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix) if len(token) > len(suffix) else token
                ranks[bytes(self.alphabet[c] for c in body) + WORD_END.encode() * (body != token)] = number
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"][token] for token in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids do not follow its merges")
        self.ranked = tiktoken.Encoding("fragments", pat_str=f"[^{CUT}]+", mergeable_ranks=ranks, special_tokens={})
        self.special = special
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.token_text = {number: token for token, number in (model["vocab"] | special).items()}
        # joined[a, b]: some token holds byte b right after byte a.
        self.joined = np.zeros((256, 256), bool)
        for token in ranks:
            codes = np.frombuffer(token, np.uint8)
            self.joined[codes[:-1], codes[1:]] = True
        self.joined[:, 0x80:0xC0] = True  # never cut inside a character

    def split_words(self, text: str) -> list[str]:
        """The normalised words of a text, white space dropped."""
        if PLAIN.fullmatch(text):
            return self.words.findall(text.lower())
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [bytes(self.alphabet[c] for c in piece).decode() for piece, _ in pieces]

    def fragments(self, text: str) -> str:
        """The text's words with their ends marked, and every forced
        boundary marked as a cut."""
        words = self.split_words(text)
        if not words:
            return ""
        codes = np.frombuffer((WORD_END.join(words) + WORD_END).encode(), np.uint8)
        cuts = np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1
        return np.insert(codes, cuts, ord(CUT)).tobytes().decode()

    def encode(self, text: str) -> list[int]:
        if MARKERS.search(text):  # the marker characters themselves can't be told from marks
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if self.special_text is None or not self.special_text.search(text):
            return self.ranked.encode_ordinary(self.fragments(text))
        ids: list[int] = []
        for part in self.special_text.split(text):
            ids += [self.special[part]] if part in self.special else self.ranked.encode_ordinary(self.fragments(part))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' own text, word ends included, with a blank between
        them; a vocabulary with a decoder of its own goes through it."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.token_text.__getitem__, ids))


@lru_cache(maxsize=2)
def load_encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return FragmentEncoder(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns doc_id, token_ids and decoded, one row for each row given. Null
    and empty texts have no tokens and decode to the empty string; repeated
    rows and null ids pass through; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_json)
        schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        for batch in batches:
            ids, tokens, texts, held = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = encoder.encode(text.as_py() or "")
                ids.append(doc_id)
                tokens.append(np.array(found, np.int32))
                texts.append(encoder.decode(found))
                held += len(found)
                if held >= BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.list_(pa.int32())), pa.array(texts, pa.string())], schema=schema)
                    ids, tokens, texts, held = [], [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.list_(pa.int32())), pa.array(texts, pa.string())], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def encoding_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from
    them, to compare encodings between tokenizer versions or clusters."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", folder))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
