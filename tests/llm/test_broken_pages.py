"""Text of very deep and broken pages, made up for these tests."""

import pytest

from chatlens.llm.html_text import extract_text

DEEP = 100_000


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div>" * DEEP + "deep", "deep"),
        ("<p>one</p>" + "<b>" * DEEP + "two" + "</i>" * DEEP, "one\ntwo"),
        ("<p>one</p>" + "<a b " * 200_000, "one\n" + " ".join(["<a b"] * 200_000)),
        ("<p>one</p> two <!-- no end" + " <p" * DEEP, "one\ntwo"),
    ],
    ids=["blocks", "inline", "open tags", "open comment"],
)
def test_text_of_broken_pages(spark, html, text):
    pages = spark.createDataFrame([(1, "https://a.example/x", html), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: text, 2: ""}
