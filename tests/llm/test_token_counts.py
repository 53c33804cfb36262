"""Prefix token counts against the tokenizer itself, on texts made up for these tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from chatlens.llm.token_counts import VOCABULARY, PrefixCounter, characters_within, prefix_tokens, tokens_of_first

SCHEMA = "doc_id long, text string, prefix_tokens string, n_tokens int"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def size(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_of_odd_words(vocabulary, size):
    draw = random.Random(3)
    letters = [*"aeinrst'!.<|>01AÉéßΣİǅ🙂", "é", "ạ", "̂", "가", "가", "が", "ﬁ", "ͅ"]
    letters += ["<|endoftext|>", "<|endo", "'re", "'LL", "\xa0", " ", "\x1f", "\x85", "​", "international"]
    words = ["".join(draw.choices(letters, k=draw.randint(1, 12))) for _ in range(1500)]
    counter = PrefixCounter(vocabulary)
    counts, length = counter.many(words)
    at = 0
    for word, n in zip(words, length.tolist()):
        want = [size(word[:p]) for p in range(1, len(word) + 1)]
        assert counts[at : at + n].tolist() == want, word
        assert counter.one(word) == [0, *want], word
        at += n


def test_every_prefix_of_texts(spark, vocabulary, size):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["token", "Überraschung,", "we're", "12:30", "\n", "\t ", "ok...", "日本語"], k=n)) for n in (1, 5, 40, 40)]
    texts += [texts[1], None, "", "  ", "\n\n a", "é  "]
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "one", "", 0)], SCHEMA)
    found = prefix_tokens(docs.repartition(3), vocabulary)
    rows = found.select("*", tokens_of_first(7).alias("cut"), characters_within(3).alias("fits")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = r.text or ""
        want = [size(text[:p]) for p in range(len(text) + 1)]
        assert r.prefix_tokens == want
        assert r.cut == size(text[:7])
        assert r.fits == max(p for p, n in enumerate(want) if n <= 3)


def test_long_texts_and_no_texts(spark, vocabulary, size):
    texts = ["a" * 30_000, "word " * 100_000, "x1" * 20_000, "é" * 5_000]
    found = prefix_tokens(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA), vocabulary)
    assert {r.doc_id: r.n for r in found.selectExpr("doc_id", "element_at(prefix_tokens, -1) n").collect()} == {i: size(t) for i, t in enumerate(texts)}
    assert prefix_tokens(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
