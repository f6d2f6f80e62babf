"""Fragment-wise encoding, packing and language-model scores against plain
versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwork.llm import bpe, lm_scores, packing

ODD_TEXTS = [
    None, "", "  \n", "İstanbul ΣΑΣ ςΣ", "a\x01b", "a\x02 \x1c \x85 b\xa0c", "don't IT'S", "é café", "日本語 テスト１２",
    "<|startoftext|>Hi<|endoftext|> <|ENDOFTEXT|>", "ﬁ ½ x² ŉ ſ", "</w> a</w>", "👍🏽 x", "word " * 3000, "x" * 5000, "same text", "same text",
]


def table(spark, texts, first=0):
    """Documents with a repeated id, a null id and columns of clashing names."""
    rows = [(i + first, t, "en", 1.0, 2) for i, t in enumerate(texts)] + [(first, "again", None, None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, score double, length int")


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(bpe.tokenizer_file("word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="abcthéß' .1\n<|>", max_size=60))
def test_fragments_encode_like_the_library(encoder, text):
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == ids
    assert encoder.decode(ids) == encoder.tokenizer.decode(ids, skip_special_tokens=False)


def test_every_token_encodes_to_itself(encoder):
    """A token whose own text splits otherwise could arise only here, by
    merges that the file doesn't list."""
    whole = {t[:-4]: n for t, n in encoder.tokenizer.get_vocab().items() if re.fullmatch("[a-z]+</w>", t)}
    found = encoder.tokenizer.encode_batch(list(whole), add_special_tokens=False)
    assert [e.ids for e in found] == [[n] for n in whole.values()]


def test_encode_texts(spark, encoder):
    found = bpe.encode_texts(table(spark, ODD_TEXTS), bpe.tokenizer_file("word_bpe_49k.json")).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    texts = {(i, j) for i, j in enumerate(ODD_TEXTS)}
    for row in found[: len(ODD_TEXTS)]:
        text = dict(texts)[row["doc_id"]] or ""
        assert row["token_ids"] == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert bpe.encode_texts(table(spark, []).limit(0), bpe.tokenizer_file("word_bpe_49k.json")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_packing_uses_every_length_once(counts):
    filled = packing.best_two_fit(counts, 64)
    used = Counter()
    for lengths, times in filled:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)
    total = sum(k * n for k, n in counts.items())
    assert sum(times for _, times in filled) <= 2 * total / 64 + 1


def test_second_piece_pair_fills_the_gap():
    assert packing.best_two_fit({60: 1, 30: 1, 20: 1, 19: 1}, 100)[0] == ([60, 20, 19], 1)


def test_pack_documents(spark):
    tokenizer = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(spark, table(spark, ODD_TEXTS), tokenizer, capacity=128).collect()
    for i, text in list(enumerate(ODD_TEXTS))[1:]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 128 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert packing.pack_documents(spark, table(spark, []).limit(0), tokenizer).count() == 0


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x20\x09-\x0D]+", lower) + [None]


def test_lm_scores(spark):
    texts = [*ODD_TEXTS, "the cat sat on the mat", "the cat sat on the sofa", "a dog sat"]
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = lm_scores.score_texts(spark, table(spark, texts), held).collect()
    everything = [*enumerate(texts), (0, "again"), (None, "no id")]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in everything if not out(i) for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (str(i), out(i), len(tokens(t)), sum(w in counts for w in tokens(t)), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6))
        for i, t in everything
    )
    assert expected == sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found)
    assert all(r["train_tokens"] == total and r["score"] <= 0 for r in found)
    assert lm_scores.score_texts(spark, table(spark, []).limit(0), held).count() == 0


def test_lm_scores_in_rounds(spark, monkeypatch):
    """A filter larger than one group still knows every word and pair."""
    monkeypatch.setattr(lm_scores, "GROUP_BYTES", 1 << 13)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 60) % 3000) for _ in range(200)]
    found = {r["doc_id"]: r["score"] for r in lm_scores.score_texts(spark, table(spark, texts), F.col("doc_id") % 7 == 2).collect()}
    rows = [tokens(t) for t in texts]
    training = [w for i, w in enumerate(rows) if i % 7 != 2] + [tokens("again"), tokens("no id")]
    words, pairs = Counter(x for w in training for x in w), Counter(x for w in training for x in zip(w, w[1:]))
    total = sum(words.values())
    rounded = lambda n: (3 * 2 ** (n.bit_length() - 1) - 1) / 2 if n else 0
    alone = lambda x: (rounded(words[x]) + 1) / (total + len(words) + 1)
    after = lambda x, y: (rounded(pairs[x, y]) + 50 * alone(y)) / (rounded(words[x]) + 50)
    off = [abs(found[i] - math.log10(alone(w[0])) - sum(math.log10(after(*x)) for x in zip(w, w[1:]))) for i, w in enumerate(rows) if i]
    assert np.median(off) < 1e-6 and max(off) < 6


def test_count_filter_never_forgets():
    rng = np.random.default_rng(7)
    hashes, counts = rng.integers(0, 2**63, 5000).astype(np.uint64), rng.integers(1, 1000, 5000)
    model = lm_scores.CountFilter(np.zeros(1 << 16, np.uint8), 1)
    model.add(hashes, counts)
    found = model.counts(hashes)
    assert (found >= counts / 2).all() and np.mean(found <= 2 * counts) > 0.95
    assert np.mean(model.counts(rng.integers(0, 2**63, 5000).astype(np.uint64)) > 0) < 0.05
