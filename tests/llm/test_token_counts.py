"""Token counts against the library's own unigram tokenizer."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from feedwork.llm import token_counts


def library(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return lambda text: len(tokenizer.encode(" ".join(text.split())).ids) if text.split() else 0


pieces = st.dictionaries(st.text("▁ab", min_size=1, max_size=3).filter(lambda p: "▁" not in p[1:]), st.sampled_from([-1.0, -2.0, -3.0, -4.0]), min_size=1)


@settings(max_examples=300, deadline=None)
@given(pieces, st.text("abc ", max_size=20))
def test_ties_and_unknown_letters(vocabulary, text):
    vocabulary = list(vocabulary.items())
    assert token_counts.TokenCounter(vocabulary).count(text) == library(vocabulary)(text)


def test_count_tokens(spark):
    vocabulary = token_counts.unigram_vocabulary()
    texts = [None, "", " \n ", "Hello  world\tagain", "日本語 テスト 👍", "x" * 3000, "many words " * 5000, "many words"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "twice", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    count = library(vocabulary)
    found = token_counts.count_tokens(documents, vocabulary).collect()
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, n_tokens={count(t or '')})" for i, t, _ in rows)
    assert token_counts.count_tokens(documents.limit(0), vocabulary).count() == 0
