"""Document operators against brute force, on small texts made up for these tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm import near_documents, near_lines
from chatlens.llm.decontamination import contaminated_documents
from chatlens.llm.mixing import mix_documents
from chatlens.llm.near_documents import near_duplicate_groups
from chatlens.llm.near_lines import drop_repeated_lines
from chatlens.llm.quality import fit_quality_model, with_quality_score
from chatlens.llm.repeated_passages import remove_repeated_passages
from chatlens.llm.secrets import RULES, find_secrets
from chatlens.llm.words import mix, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, name int"


def _text(draw, n):
    return " ".join(draw.choice("abcdefghij") + str(draw.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, shared passages, repeated words and odd rows."""
    draw = random.Random(5)
    base = [_text(draw, n) for n in (300, 180, 120, 60, 50, 49, 7, 4)]
    shared = _text(draw, 55)
    rows = list(base)
    for text in base[:4]:
        words = text.split()
        for edits in (1, 2, 4, 9):
            copy = list(words)
            for at in draw.sample(range(len(copy)), edits):
                copy[at] = "edited"
            rows.append(" ".join(copy))
    rows += [f"{_text(draw, 30)} {shared} {_text(draw, 20 + k)}" for k in range(3)]
    rows += [base[0], base[5], base[7].upper(), "x " * 130, "x " * 90, "", None, " \t\n", "é ß " * 60]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None, None)], SCHEMA).repartition(3)


def _sets(texts):
    out = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        out[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    return out


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = _sets(texts)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_repeated_passages_equal_window_search(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert found.pop(None) == (300, 0, texts[0])
    assert found == want


def test_lines_keep_the_first_of_each_group(spark):
    line = "a line that is long enough to be compared with every other line of this small corpus, word by word"
    rows = [
        (1, f"{line}\nshort\n{line}"),
        (2, f"{line.replace('small', 'smell')}\nshort\nsomething else that only this text has to say"),
        (3, None),
        (4, ""),
        (None, line),
    ]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == {
        1: (f"{line}\nshort", 3, 1),
        2: ("short\nsomething else that only this text has to say", 3, 1),
        3: (None, 0, 0),
        4: ("", 1, 0),
        None: (line, 1, 0),
    }


def _grouped(sets, percent):
    """The smallest member of each set's group, by comparing all pairs."""
    group = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b in range(a):
            both = len(left & sets[b])
            if group[a] != group[b] and 100 * both >= percent * (len(left) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    return group


def test_similar_lines_of_one_template_are_all_found(spark):
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template = letters(90)
    lines = [template + start + letters(8) for start in (letters(4) for _ in range(200)) for _ in range(2)]
    group = _grouped([{x[k : k + 9] for k in range(len(x) - 8)} for x in lines], 80)
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.n_removed} == set(group)


def test_similar_documents_of_one_template_are_all_found(spark):
    draw = random.Random(9)
    template = _text(draw, 100)
    texts = [f"{template} {start} {_text(draw, 7)}" for start in (_text(draw, 4) for _ in range(300)) for _ in range(2)]
    group = _grouped(list(_sets(dict(enumerate(texts))).values()), 85)
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=85).collect()
    assert [r.component_id for r in sorted(found)] == group


def test_benchmark_items_are_found_by_containment(spark, docs, texts):
    items = {7: " ".join(texts[1].split()[20:60]), 8: "words that no document has in this order at all", 9: "too short", 10: None}
    bench = spark.createDataFrame([*items.items(), (7, items[7])], "item_id long, text string")
    sets, asked = _sets(texts), _sets(items)
    want = {
        (d, i) for d in sets for i in (7, 8) if len(asked[i] & sets[d]) >= 0.8 * len(asked[i])
    }
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, bench).collect()} == want


def test_mixture_meets_targets_and_repeats_its_draw(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", f"s{i % 3}", 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, 1)], "doc_id long, text string, lang string, source string, topic int")
    target = lambda name, **w: spark.createDataFrame([(k, float(v)) for k, v in w.items()], f"{name} string, target double")
    targets = {"lang": target("lang", en=1, de=1), "source": target("source", s0=1, s1=1, s2=2), "topic": target("topic", notes=1)}
    mixed = mix_documents(docs, targets=targets, keep_share=0.4)
    found = mixed.collect()
    assert len(found) == 3001
    kept = lambda **w: sum(r.probability for r in found if all(r[k] == v for k, v in w.items()))
    assert kept(lang="de") == pytest.approx(600, rel=0.01) and kept(source="s2") == pytest.approx(600, rel=0.01)
    assert abs(sum(r.sampled for r in found) - 1200) < 120
    assert {r.doc_id for r in found if r.sampled} == {r.doc_id for r in mixed.where("sampled").collect()}


def test_quality_model_tells_held_out_texts_apart(spark):
    draw = random.Random(2)
    rows = [(i, _text(draw, 40) if i % 3 else " | ".join(_text(draw, 40).split())) for i in range(240)]
    docs = spark.createDataFrame([*rows, (None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(5, None), (None, 1)], "doc_id long, quality int")
    scored = with_quality_score(docs, fit_quality_model(docs, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 242
    held = [r for r in scored if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held) >= 78


def test_secrets_are_found_once_per_content(spark):
    # These credentials are made up for the test.
    key = "AKIA" + "ABCDEFGH12345678"
    rows = [
        (1, f"é password = 'abcdefghijkl' {key}"),
        (2, f"é password = 'abcdefghijkl' {key}"),
        (3, "secret=token: abcdefghijklmnop 0123456789abcdef"),
        (4, None),
        (None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, added = find_secrets(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in found.collect()}
    assert spans[1] == spans[2] == [("assign", 2, 26), ("access", 28, 48)]
    assert spans[3] == [("hex", 31, 47)] and spans[4] == [] and spans[None] == []
    assert added.count() == 3 * len(RULES)
    again, more = find_secrets(docs, ledger=added)
    assert more.count() == 0
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in again.collect()} == spans
    _, changed = find_secrets(docs, added, (*RULES[:-1], RULES[-1]._replace(version=2)))
    assert changed.count() == 3


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
    assert contaminated_documents(none, docs.selectExpr("doc_id item_id", "text")).count() == 0
    assert mix_documents(none).count() == 0
    assert find_secrets(none)[0].count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert with_quality_score(none, fit_quality_model(none, labels)).count() == 0


@pytest.mark.parametrize("rows", range(21))
def test_buckets_of_few_rows_give_all_their_pairs(rows):
    """Every pair of one bucket is proposed, however few rows a task has and however they are cut into batches."""
    ids = np.arange(rows, dtype=np.int64)
    all_pairs = {(a, b) for a in range(rows) for b in range(a + 1, rows)}
    for cut in (rows, 2, 1):
        slices = [slice(at, at + cut) for at in range(0, rows, max(cut, 1))]
        columns = {"key": ids * 0, "rep": ids, "hub": ids * 0, "size": ids * 0 + rows}
        batches = (pa.RecordBatch.from_pydict({c: v[s] for c, v in columns.items()}) for s in slices)
        found = {(r["a"], r["b"]) for batch in near_documents._bucket_pairs(batches) for r in batch.to_pylist()}
        assert found == {p for p in all_pairs if rows <= 16 or p[1] - p[0] <= 3 or p[0] == 0}
        batches = (pa.RecordBatch.from_pydict({"key": ids[s] * 0, "line": ids[s]}) for s in slices)
        found = [r for batch in near_lines._pairs(batches) for r in batch.to_pylist()]
        assert {(r["a"], r["b"]) for r in found if not r["member"]} == {p for p in all_pairs if p[1] - p[0] <= 6 or p[0] == 0}
        assert {r["b"] for r in found if r["member"]} == (set(range(rows)) if rows > 8 else set())


def test_window_names_are_polynomials_of_their_words():
    words = np.random.default_rng(5).integers(0, 1 << 63, 80, dtype=np.uint64)
    factor = 0x9E3779B97F4A7C15
    for size in (1, 2, 5, 8, 9, 50, 80):
        plain = [sum(int(w) * factor ** (size - 1 - k) for k, w in enumerate(words[i : i + size])) % (1 << 64) for i in range(81 - size)]
        assert windows(words, size).tolist() == mix(np.array(plain, dtype=np.uint64)).tolist()
    assert len(windows(words, 81)) == 0
