"""Fuzzy line deduplication over a whole corpus by MinHash.

Lines are sets of character shingles.  Equal lines share a name and are handled
as one; bands of MinHash minima propose pairs of different lines, the full
shingle sets confirm them, and distributed union-find groups them.  Large buckets
are then compared in full where they are not one group yet.  Of each group of equal
or similar lines, the first in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.buckets import join_large_buckets
from chatlens.llm.graph import components, cut_lineage, small_side
from chatlens.llm.shingles import distinct_pairs, signatures
from chatlens.llm.words import bounded, distinct, mix, names_of_spans, windows
from chatlens.sources.tables import table_path

SHINGLE_CHARS = 9
SIMILARITY_PERCENT = 80
#: Shorter lines recur by chance ("Yes.", closing brackets) and are left alone.
MIN_LINE_CHARS = 20
BAND_ROWS, BANDS = 4, 14
#: A line is first compared with the first of its bucket and with so many before it.
#: That is all of a bucket of up to ``NEAR + 2`` lines.
NEAR = 6
#: Text that is hashed at once; its shingles fit into a processor's cache.
_BATCH_BYTES = 1 << 17
#: A task remembers so many lines that it has met, so that a very common line costs it one entry.
_REMEMBERED = 1 << 20
#: Names of the characters below this code point are looked up.
_COMMON = 1 << 16
_CHARACTERS = mix(np.arange(_COMMON, dtype=np.uint64))


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, line starts and ends, each line's text and its number within it."""
    plain = [x or "" for x in texts.to_pylist()]
    points = np.frombuffer("\n".join(plain).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    breaks = np.flatnonzero(points == 10)
    start, end = np.r_[0, breaks + 1], np.r_[breaks, len(points)]
    count = np.array([x.count("\n") + 1 for x in plain], dtype=np.int64)
    owner = np.repeat(np.arange(len(plain)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return points, start, end, owner, number


def _shingles(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all shingles of the given lines, repeated ones included."""
    common = not len(points) or points.max() < _COMMON
    every = windows(_CHARACTERS[points] if common else mix(points.astype(np.uint64)), SHINGLE_CHARS)
    size = np.maximum(end - start - SHINGLE_CHARS + 1, 0)
    first = np.r_[0, np.cumsum(size)]
    at = np.repeat(start - first[:-1], size) + np.arange(first[-1])
    return every[at], first


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band names of every line; a line that the task still remembers is not repeated."""
    met = np.arange(1, _REMEMBERED + 1, dtype=np.uint64)  # no place holds a name that belongs there
    for whole in batches:
        for batch in bounded(whole, most=_BATCH_BYTES):
            points, start, end, _, _ = _lines(batch["text"])
            long = end - start >= MIN_LINE_CHARS
            start, end = start[long], end[long]
            name, at = np.unique(names_of_spans(points, start, end), return_index=True)
            place = (name % np.uint64(_REMEMBERED)).astype(np.int64)
            new = met[place] != name
            met[place] = name
            name, at = name[new], at[new]
            minima = signatures(*_shingles(points, start[at], end[at]), BAND_ROWS * BANDS).T.reshape(BANDS, BAND_ROWS, -1)
            key = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(name), axis=1)
            for k in range(BAND_ROWS):
                key = mix(key + minima[:, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)), pa.array(np.tile(name, BANDS).view(np.int64))], names=["key", "line"]
            )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within runs of equal ``key``; rows come sorted by key and line.

    Every line of a run that has more than these pairs follows as a row ``key, line``
    with ``member`` set.
    """
    most = NEAR + 2
    old_key = old_line = np.zeros(0, dtype=np.int64)
    head = None
    for batch in batches:
        key, line = (np.concatenate([old, batch[c].to_numpy()]) for c, old in (("key", old_key), ("line", old_line)))
        fresh = len(old_key)
        again = np.zeros(len(key), dtype=bool)  # a line that several tasks have met
        again[1:] = (key[1:] == key[:-1]) & (line[1:] == line[:-1])
        key, line = key[~again], line[~again]
        new = np.r_[True, key[1:] != key[:-1]]
        heads = line[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        if head is not None and len(key):
            heads[key == head[0]] = head[1]
        left, right = [heads[fresh:]], [line[fresh:]]
        for lag in range(1, NEAR + 1):
            low = min(max(fresh, lag), len(key))
            if low < lag:
                break
            same = key[low:] == key[low - lag : len(key) - lag]
            left.append(line[low - lag : len(key) - lag][same])
            right.append(line[low:][same])
        a, b = distinct_pairs(np.concatenate(left), np.concatenate(right))
        # A row with an equal key ``most`` rows before it shows that it and all rows between are of a large run.
        large = np.zeros(len(key) + 1, dtype=np.int64)
        ends = np.arange(max(fresh, most), len(key))
        ends = ends[key[ends] == key[ends - most]]
        np.add.at(large, ends - most, 1)
        np.add.at(large, ends + 1, -1)
        large = np.cumsum(large[:-1]) > 0
        columns = np.r_[a, key[large]], np.r_[b, line[large]], np.arange(len(a) + large.sum()) >= len(a)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b", "member"])
        if len(key):
            head = (key[-1], heads[-1])
        old_key, old_line = key[-most:], line[-most:]


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and place of every line that is long enough."""
    for whole in batches:
        for batch in bounded(whole, most=_BATCH_BYTES):
            points, start, end, owner, number = _lines(batch["text"])
            long = np.flatnonzero(end - start >= MIN_LINE_CHARS)
            name = names_of_spans(points, start[long], end[long])
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), batch["doc_id"].take(pa.array(owner[long])), pa.array(number[long], pa.int32())],
                names=["line", "doc_id", "number"],
            )


def _sets(texts: pa.Array, shift: int) -> np.ndarray:
    """Sorted distinct shingles of all lines at once, each with its line's number in the bits above ``shift``."""
    points, start, end, _, _ = _lines(texts)
    every, first = _shingles(points, start, end)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    return distinct(owner << np.uint64(shift) | every >> np.uint64(64 - shift))


def _line_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    points, start, end, _, _ = _lines(texts)
    return _shingles(points, start, end)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole, "text_b", most=_BATCH_BYTES):
                shift = 64 - batch.num_rows.bit_length()
                left, right = _sets(batch["text_a"], shift), _sets(batch["text_b"], shift)
                x, y, both = (
                    np.bincount((names >> np.uint64(shift)).astype(np.int64), minlength=batch.num_rows)
                    for names in (left, right, np.intersect1d(left, right, assume_unique=True))
                )
                yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (x + y - both)))

    return confirm


def similar_lines(docs: DataFrame, lines: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of different lines with at least ``percent`` of their character shingles in common.

    ``lines`` has the name, ``doc_id`` and ``number`` of every line of ``docs``.  Returns
    ``id, component_id`` per line name that is linked with another one.
    """
    banded = docs.select("text").mapInArrow(_bands, "key long, line long")
    sorted_bands = banded.repartition("key").sortWithinPartitions("key", "line")
    proposed = cut_lineage(sorted_bands.mapInArrow(_pairs, "a long, b long, member boolean").distinct())
    pairs = proposed.where("not member").select("a", "b")
    members = proposed.where("member").select(F.col("a").alias("key"), F.col("b").alias("id"))
    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct())
    # The text of each line in question is read once, from the first document that has it.
    place = lines.join(small_side(wanted), "line").groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("at"))
    asked = place.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("at.number", "line"))).alias("asked")
    )
    holders = docs.join(small_side(cut_lineage(asked)), "doc_id")
    chosen = F.filter(F.split("text", "\n", -1), lambda _, i: F.array_contains("asked.number", i))
    found = holders.select(F.explode_outer(F.arrays_zip(F.col("asked.line").alias("line"), chosen.alias("text"))).alias("found"))
    found = found.select("found.*")
    found = cut_lineage(found.groupBy("line").agg(F.max("text").alias("text")))
    both = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
    groups = components(both.mapInArrow(_confirm(percent), "a long, b long"))
    return join_large_buckets(members, groups, found.toDF("id", "text"), _line_shingles, percent)


def drop_repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Keep one line of each group of equal or similar lines in the corpus: the first by doc_id and place.

    Returns all rows and columns of ``docs`` with a shorter ``text`` and two more
    columns, ``n_lines`` and ``n_removed``, which replace columns of these names.
    Lines end at a line feed.  A null text stays null and has no lines.  Lines under
    ``MIN_LINE_CHARS`` characters stay, as do all lines of rows with a null doc_id.
    Rows that repeat a doc_id are one document.
    """
    counted = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = cut_lineage(counted.mapInArrow(_named, "line long, doc_id long, number int"))
    groups = similar_lines(counted, lines, percent).withColumnRenamed("id", "line")
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    first = first.join(groups, "line", "left").where("n > 1 or component_id is not null")
    first = first.select("line", "first", F.coalesce("component_id", "line").alias("component"))
    kept = first.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = first.join(kept, "component").select("line", "kept")
    removed = lines.join(repeated, "line").where("struct(doc_id, number) != kept")
    removed = cut_lineage(removed.groupBy("doc_id").agg(F.collect_set("number").alias("_removed")))
    all_lines = F.split("text", "\n", -1)
    left = F.filter(all_lines, lambda _, i: ~F.array_contains("_removed", i))
    joined = docs.join(small_side(removed.withColumnRenamed("doc_id", "_doc")), F.col("doc_id") == F.col("_doc"), "left")
    return (
        joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long"))
        .withColumn("n_removed", F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long"))
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop("_doc", "_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their text after fuzzy line deduplication, and line counts."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
