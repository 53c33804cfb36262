"""Short codes for vectors: product quantization with integer arithmetic, trained by dual-tree Lloyd rounds.

Vectors become whole numbers and are cut into parts; each part is replaced by the number
of its nearest codebook entry.  Blocks of vectors keep one tree per part position, written
once.  Each round walks these trees together with a tree over the codebook's entries:
distance bounds between the boxes of two nodes rule out entries for all points below, and a
node with one entry left is assigned as a whole by its cached sum.  Only undecided leaves
compare points, in whole numbers, so that neither blocks nor tasks change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.sources.tables import table_path

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK_ROWS, LEAF_ROWS = 4096, 16
#: Larger components would leave no room in 64 bits for squared distances of long vectors.
MOST_SIZE = 16_384.0

_BLOCKS = "vec_id array<long>, label array<long>, points binary, place binary, low binary, high binary, total binary"
#: How the fields of a tree are stored.
_KINDS = (np.int32, np.int32, np.int32, np.int32, np.int64)


class Tree(NamedTuple):
    """Points in tree order, and the box and sum of every node, level by level from the root.

    The nodes of a level are neighbouring ranges; node j is halved into nodes 2j and 2j + 1 of the next.
    """

    points: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def borders(rows: int, leaf: int) -> list[np.ndarray]:
    """Where the nodes of each level begin and end; leaves have at most ``leaf`` points."""
    levels = [np.array([0, rows])]
    while np.diff(levels[-1]).max() > leaf:
        last = levels[-1]
        levels.append(np.sort(np.r_[last, (last[:-1] + last[1:]) // 2]))
    return levels


def grow_tree(points: np.ndarray, leaf: int = LEAF_ROWS) -> Tree:
    """A tree over whole-number points; every node is cut at the median of its widest dimension."""
    place = np.arange(len(points))
    low, high, total = [], [], []
    for border in borders(len(points), leaf):
        if low:
            widest = (high[-1] - low[-1]).argmax(axis=1)
            above = np.repeat(np.arange(len(widest)), np.diff(border[::2]))
            place = place[np.lexsort((points[place, widest[above]], above))]
        inside = points[place]
        for found, reduce in ((low, np.minimum), (high, np.maximum), (total, np.add)):
            found.append(reduce.reduceat(inside, border[:-1]))
    return Tree(points[place], place, *(np.concatenate(x) for x in (low, high, total)))


def _squared(gap: np.ndarray) -> np.ndarray:
    return (gap * gap).sum(axis=-1)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point in tree order (ties: the lowest index), and every entry's sum and count.

    The trees over points and entries are walked down together.  A node of entries stays with a
    node of points unless its least possible distance exceeds the greatest possible distance of
    another one.
    """
    full = 1 << (len(entries) - 1).bit_length()  # copies of the last entry fill the tree; ties never go to them
    book = grow_tree(np.concatenate([entries, np.repeat(entries[-1:], full - len(entries), axis=0)]), leaf=1)
    levels, book_levels = borders(len(tree.points), LEAF_ROWS), full.bit_length()
    code = np.zeros(len(tree.points), dtype=np.int64)
    sums, counts = np.zeros((full, entries.shape[1]), dtype=np.int64), np.zeros(full, dtype=np.int64)

    nodes, possible, first = np.zeros(1, dtype=np.int64), np.ones((1, 1), dtype=bool), 0
    for step in range(max(len(levels), book_levels)):
        border = levels[min(step, len(levels) - 1)]
        if 0 < step < len(levels):
            first += len(levels[step - 1]) - 1
            nodes, possible = np.r_[2 * nodes, 2 * nodes + 1], np.r_[possible, possible]
        if 0 < step < book_levels:
            possible = np.repeat(possible, 2, axis=1)
        low, high = tree.low[first + nodes][:, None], tree.high[first + nodes][:, None]
        at = slice(possible.shape[1] - 1, 2 * possible.shape[1] - 1)
        least = _squared(np.maximum(np.maximum(book.low[at] - high, low - book.high[at]), 0))
        most = _squared(np.maximum(book.high[at] - low, high - book.low[at]))
        possible &= least <= np.where(possible, most, np.iinfo(np.int64).max).min(axis=1)[:, None]
        if possible.shape[1] == full:
            sure = possible.sum(axis=1) == 1
            entry, done = book.place[possible[sure].argmax(axis=1)], nodes[sure]
            size = border[done + 1] - border[done]
            np.add.at(sums, entry, tree.total[first + done])
            np.add.at(counts, entry, size)
            code[_ranges(border[done], size)] = np.repeat(entry, size)
            nodes, possible = nodes[~sure], possible[~sure]

    size = levels[-1][nodes + 1] - levels[-1][nodes]
    rest = _ranges(levels[-1][nodes], size)
    allowed = np.repeat(possible[:, np.argsort(book.place)], size, axis=0)
    best = np.full(len(rest), np.iinfo(np.int64).max)
    for k, entry in enumerate(entries):
        some = np.flatnonzero(allowed[:, k])
        distance = _squared(tree.points[rest[some]] - entry)
        nearer = distance < best[some]
        best[some[nearer]], code[rest[some[nearer]]] = distance[nearer], k
    np.add.at(sums, code[rest], tree.points[rest])
    np.add.at(counts, code[rest], 1)
    return code, sums[: len(entries)], counts[: len(entries)]


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors as whole numbers, cut into parts: one row per vector, part and place."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64)
    return values.reshape(len(vectors), PARTS, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(at, BLOCK_ROWS)
            points = _whole_numbers(batch["embedding"])
            trees = [grow_tree(points[:, part]) for part in range(PARTS)]
            binary = [[np.array([tree[k] for tree in trees]).astype(kind).tobytes()] for k, kind in enumerate(_KINDS)]
            ids = [pa.ListArray.from_arrays([0, batch.num_rows], batch[c]) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*ids, *[pa.array(x, pa.binary()) for x in binary]], names=["vec_id", "label", *Tree._fields])


def _trees(block: dict) -> list[Tree]:
    """The trees of a stored block, one per part."""
    fields = [np.frombuffer(block[name], dtype=kind).astype(np.int64) for name, kind in zip(Tree._fields, _KINDS)]
    width = len(fields[0]) // len(fields[1])
    fields = [x.reshape(PARTS, -1) if name == "place" else x.reshape(PARTS, -1, width) for name, x in zip(Tree._fields, fields)]
    return [Tree(*parts) for parts in zip(*fields)]


def _sums(codebooks: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for part, tree in enumerate(_trees(block)):
                    _, more, members = nearest_entries(tree, codebooks[part])
                    total[part] += more
                    count[part] += members
        members = np.repeat(count.ravel(), total.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(members)], names=["slot", "total", "members"])

    return sums


def _codes(codebooks: np.ndarray):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                code = np.zeros((len(block["vec_id"]), PARTS), dtype=np.uint8)
                error = np.zeros(len(code), dtype=np.int64)
                for part, tree in enumerate(_trees(block)):
                    found, _, _ = nearest_entries(tree, codebooks[part])
                    code[tree.place, part] = found
                    error[tree.place] += _squared(tree.points - codebooks[part][found])
                ids = (pa.array(block[c], pa.int64()) for c in ("vec_id", "label"))
                columns = [*ids, pa.array([bytes(x) for x in code]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return codes


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all vectors, and the codebooks: whole numbers by part, entry and place.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns one row per vector, ``vec_id, label, code, error``: ``code`` has one byte per part,
    its entry's index, and ``error`` is the squared distance to the entries, summed over parts.

    Left out are null and empty vectors, those with a null, non-finite or huge component
    (``MOST_SIZE``), and those of another length than the vector with the smallest id.  Without
    vectors the codebooks are None.  Each of repeated rows counts.  Codebooks start as the
    vectors with the smallest ids; fewer vectors give fewer entries.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    whole = whole.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < MOST_SIZE)))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(ENTRIES).toArrow()["embedding"].combine_chunks()
    if not len(first):
        return whole.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), None
    length = len(first[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    first = first.filter(pc.equal(pc.list_value_length(first), length))
    codebooks = np.ascontiguousarray(_whole_numbers(first).transpose(1, 0, 2))
    blocks = cut_lineage(whole.where(F.size("embedding") == length).mapInArrow(_blocks, _BLOCKS))
    trees = blocks.select(*Tree._fields)
    for _ in range(ROUNDS):
        found = trees.mapInArrow(_sums(codebooks), "slot long, total long, members long")
        # One row per component of the codebooks.
        found = found.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).orderBy("slot").toArrow()
        total, members = (found[c].to_numpy().reshape(codebooks.shape) for c in ("total", "members"))
        codebooks = np.where(members > 0, total // np.maximum(members, 1), codebooks)
    return blocks.mapInArrow(_codes(codebooks), "vec_id long, label long, code binary, error long"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings in ``folder``, with the errors of each label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    coded = cut_lineage(coded)
    labels = cut_lineage(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    components = ",".join(map(str, codebooks.ravel())) if codebooks is not None else ""
    return coded.join(small_side(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
