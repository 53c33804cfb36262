"""The filter audit against applying every order of the filters, on rows made up for these tests."""

import re
from itertools import permutations

import pytest

from chatlens.llm.filter_audit import audit_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, failed int, rows string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(texts):
    """The filters that each text fails, by id."""
    out = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": any(j < i and other == text for j, other in texts.items()),
        }
        out[i] = {name for name, bad in checks.items() if bad}
    return out


def _audit(rows, labels):
    """Apply all orders in turn, and add up each filter's removals."""
    fails = _fails({i: text or "" for i, text, _ in rows})
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        found = {}
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(gone)
                found["".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in fails[i] for i in ids) - len(gone),
                    sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                )
        out |= {(part, order, step): (*values, total[order[step - 1]]) for (order, step), values in found.items()}
    return out


def _found(docs, labels):
    return {tuple(r[:3]): tuple(r[3:]) for r in audit_documents(docs, labels).collect()}


def test_every_order_equals_its_application(spark):
    long = " ".join(f"word{k}" for k in range(220))
    texts = [long, long, long + " #", long + " #", "few words", "FEW WORDS", "same " * 300, "same " * 300, "A B$ " * 150]
    texts += [None, "", " \t\n", long + " x\x0bé 🙂", "SAME| " * 300, long.upper(), "w" * 300_000, "x " * 400_000]
    rows = [(7 * i % 19, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 19, 2)} | {7: (None, 1)}
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], DOCS).repartition(3)
    found = _found(docs, spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    assert found == _audit(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents_and_rows_without_id(spark):
    labels = spark.createDataFrame([], LABELS)
    assert _found(spark.createDataFrame([], DOCS), labels) == {}
    rows = [(None, "one", "en", 0, ""), (None, "one", "en", 0, ""), (3, "one", "en", 0, ""), (3, "one", "en", 0, "")]
    found = _found(spark.createDataFrame(rows, DOCS), labels)
    assert found["en", "EABCD", 1] == (4, 0, 0, 0, 0, 0, 0)  # a repeated row of one document repeats no other document
    assert found["en", "AEBCD", 1] == (0, 4, 0, 4, 0, 0, 480)


@pytest.mark.parametrize("rows", [1, 40])
def test_repeated_texts_fail_but_for_the_first(spark, rows):
    docs = spark.range(rows).selectExpr("id as doc_id", "'one' as text", "'en' as lang")
    found = _found(docs, spark.createDataFrame([], LABELS))
    assert found["en", "EABCD", 1][:2] == (1, rows - 1)
