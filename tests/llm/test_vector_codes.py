"""Vector codes against plain Lloyd rounds over all points and entries, on vectors made up for these tests."""

import numpy as np
import pytest

from chatlens.llm.vector_codes import compress_vectors, grow_tree, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _lloyd(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows)
    points = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = points[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        distance = ((points[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = distance.argmin(axis=2)
        if not last:
            for part in range(8):
                for k in range(books.shape[1]):
                    own = points[code[:, part] == k, part]
                    if len(own):
                        books[part, k] = own.sum(axis=0) // len(own)
    return {i: (bytes(c.tolist()), int(e)) for (i, _), c, e in zip(rows, code, distance.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize(("rows", "entries", "spread"), [(1, 1, 9), (17, 3, 2), (500, 16, 2), (4000, 16, 900), (4096, 13, 90)])
def test_trees_find_the_nearest_entry_with_ties_to_the_lowest(rows, entries, spread):
    draw = np.random.default_rng(rows)
    centres = draw.integers(-4000, 4000, (9, 5))
    points = centres[draw.integers(0, 9, rows)] + draw.integers(-spread, spread, (rows, 5))
    book = points[draw.integers(0, rows, entries)]
    tree = grow_tree(points)
    code, sums, counts = nearest_entries(tree, book)
    want = ((tree.points[:, None] - book[None]) ** 2).sum(axis=-1).argmin(axis=1)
    assert (code == want).all()
    assert (tree.points == points[tree.place]).all()
    assert (counts == np.bincount(want, minlength=entries)).all()
    assert (sums == [tree.points[want == k].sum(axis=0) for k in range(entries)]).all()


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_plain_rounds(spark, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(0, 0.3, (12, 24))
    rows = [(int(i), (centres[i % 12] + draw.normal(0, 0.02 * (i % 3), 24)).tolist()) for i in draw.permutation(n)]
    odd = [None, [], [0.1] * 23 + [None], [0.1] * 23 + [float("nan")], [0.1] * 23 + [float("inf")], [1e30] * 24, [0.5] * 8]
    frame = [(i, v, [None, 1, 2][i % 3], "clash", None) for i, v in rows] + [(2 * n + k, v, 1, None, None) for k, v in enumerate(odd)]
    coded, books = compress_vectors(spark.createDataFrame(frame, SCHEMA).repartition(5))
    want, want_books = _lloyd(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want
    assert (books == want_books).all()


def test_without_vectors_and_with_repeated_rows(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert coded.collect() == [] and books is None
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.25] * 8, 1, "", "")] * 40 + [(None, [0.5] * 8, 1, "", "")], SCHEMA))
    # The vector without id takes over the entry that it shares at first.
    assert [r.error for r in coded.collect()] == [0] * 41
