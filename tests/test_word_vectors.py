"""The learned sentence encoder on made-up chats in which several words say the same thing."""

import random
import re

import numpy as np
import pytest

from chatlens.functions.text import words
from chatlens.operators.word_vectors import encode_words

# Topics with pairs of synonyms that never meet in one text.
SYNONYMS = {
    "travel": [("car", "auto"), ("road", "street"), ("drive", "steer"), ("fast", "quick")],
    "meals": [("dinner", "supper"), ("tasty", "yummy"), ("cook", "prepare"), ("soup", "broth")],
    "money": [("pay", "spend"), ("cheap", "inexpensive"), ("price", "cost"), ("coin", "penny")],
}
CONTEXT = {"travel": ["engine", "bridge", "map"], "meals": ["pan", "salt", "table"], "money": ["bank", "account", "number"]}


def _text(draw, topic):
    picked = [draw.choice(pair) for pair in draw.sample(SYNONYMS[topic], 3)] + draw.sample(CONTEXT[topic], 2) + ["please", "today"]
    draw.shuffle(picked)
    return " ".join(picked)


def _vectors(rows):
    return {r.id: np.array(r.embedding) for r in rows.select("id", "embedding").collect()}


def test_only_word_counts_are_shuffled_by_key(spark):
    words_of = [(i % 40, f"w{i * i % 97}", 1 + i % 3) for i in range(4000)]
    counts = spark.createDataFrame(words_of, "id int, word string, times int").repartition(8)
    known = [(f"w{i}", 1 + i, [float(i % 7 - 3), float(i % 5 - 2), 1.0]) for i in range(90)]
    vectors = spark.createDataFrame(known, "word string, n long, vector array<float>")
    found = encode_words(counts, ["id"], vectors)
    near = _vectors(found)
    plan = found._jdf.queryExecution().executedPlan()
    found.collect()
    final = plan.toString().split("== Initial Plan ==")[0]
    assert "partial_aggregate_metrics" in final
    assert not re.search(r"Exchange[^\n]*\n[^\n]*partial_aggregate_metrics", final)
    total = sum(n for _, n, _ in known)
    for frequent in (0, 30):
        mixed = _vectors(encode_words(counts, ["id"], vectors, frequent_words=frequent))
        assert all(np.allclose(mixed[i], near[i], atol=1e-6) for i in range(40))
    weight = {w: np.array(v) * 1e-3 / (1e-3 + n / total) for w, n, v in known}
    own = sum(times * weight[w] for i, w, times in words_of if i == 3 and w in weight)
    assert np.allclose(near[3], own / np.linalg.norm(own), atol=1e-6)
