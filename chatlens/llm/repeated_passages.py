"""Remove long passages that repeat across documents, found by recompression.

Rounds of recompression rewrite every document's word sequence: first runs of one
symbol become one symbol, then pairs whose halves fall on opposite sides of a
partition of all symbols.  A new symbol's name is a hash of what it stands for, so
names are global, and equal passages get equal symbols except near their ends.
Symbols that several documents share therefore reveal repeats.  Only windows with
enough words under shared symbols are then compared exactly, by name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.llm.words import Words, bounded, mix, windows, words_of
from chatlens.session import scratch_path
from chatlens.sources.tables import table_path

WINDOW_WORDS = 50
ROUNDS = 8
#: Symbols stand for at most so many words, so that each window has inner ones.
MAX_SPAN = 10
#: Symbols near a repeat's ends depend on what stands outside it.  A window is compared exactly if
#: at least this share of its words is under shared symbols.
SHARED_WORDS = 0.3


def recompress(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of word sequences, each with the place of its first word and its number of words.

    ``owner`` tells which document a word belongs to; no symbol spans two documents.
    """
    name, start, span = words, np.arange(len(words)), np.ones(len(words), dtype=np.int64)
    with np.errstate(over="ignore"):
        for level in range(1, ROUNDS + 1):
            if len(name) < 2:
                break
            # Runs: equal neighbours become one symbol; long runs become several of equal length.
            new = np.r_[True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])]
            head = np.flatnonzero(new)
            place = np.arange(len(name)) - np.repeat(head, np.diff(np.r_[head, len(name)]))
            head = np.flatnonzero(place % np.maximum(1, MAX_SPAN // span) == 0)
            length = np.diff(np.r_[head, len(name)])
            name = np.where(length > 1, mix(name[head] * np.uint64(5) + length.astype(np.uint64)), name[head])
            start, owner, span = start[head], owner[head], span[head] * length
            # Pairs: the partition is drawn anew in each round, by a hash of the name.
            right = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
            pair = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1]) & (span[1:] + span[:-1] <= MAX_SPAN)
            first = np.flatnonzero(pair)
            name, span = name.copy(), span.copy()
            name[first] = mix(name[first] * np.uint64(3) + mix(name[first + 1]))
            span[first] += span[first + 1]
            keep = np.r_[True, ~pair]
            name, start, owner, span = name[keep], start[keep], owner[keep], span[keep]
    return name, start, span


def _owners(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and length of each document's whole word sequence."""
    for whole in batches:
        for batch in bounded(whole):
            words = words_of(batch["text"])
            own = zip(words.first[:-1], words.first[1:])
            name = [int.from_bytes(hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=8).digest(), "little", signed=True) for a, b in own]
            columns = [batch["row"], batch["doc_id"], pa.array(name, pa.int64()), pa.array(np.diff(words.first))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "name", "n_words"])


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in bounded(whole):
            words = words_of(batch["text"])
            owner = _owners(words)
            name, start, span = recompress(words.hash, owner)
            own = owner[start] if len(start) else start
            columns = [
                pa.array(name.view(np.int64)),
                batch["row"].take(pa.array(own)),
                batch["doc_id"].take(pa.array(own)),
                pa.array((start - words.first[own]).astype(np.int32)),
                pa.array(span.astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["symbol", "row", "doc_id", "start", "span"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each document's pieces of ``start`` and ``span`` into few spans ``begins`` to ``ends``."""
    for batch in batches:
        begins, ends = [], []
        for start, span in zip(batch["starts"], batch["spans"]):
            start, span = (x.values.to_numpy(zero_copy_only=False) for x in (start, span))
            order = np.argsort(start, kind="stable")
            low, high = start[order], np.maximum.accumulate((start + span)[order])
            new = np.r_[True, low[1:] > high[:-1]]
            begins.append(low[new])
            ends.append(high[np.r_[new[1:], True]])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(begins, kind), pa.array(ends, kind)], names=["row", "begins", "ends"])


def _covered(size: int, begins: pa.Scalar, ends: pa.Scalar) -> np.ndarray:
    change = np.zeros(size + 1, dtype=np.int64)
    if begins.is_valid:
        change[begins.values.to_numpy(zero_copy_only=False)] += 1
        change[ends.values.to_numpy(zero_copy_only=False)] -= 1
    return np.cumsum(change[:size]) > 0


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Names and places of windows with enough words under shared symbols."""
        for whole in batches:
            for batch in bounded(whole):
                words = words_of(batch["text"])
                names, places, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    if high - low < size:
                        continue
                    under = np.r_[0, np.cumsum(_covered(high - low, batch["begins"][i], batch["ends"][i]))]
                    at = np.flatnonzero(under[size:] - under[:-size] >= SHARED_WORDS * size)
                    if len(at):
                        names.append(windows(words.hash[low:high], size)[at])
                        places.append(at)
                        owner.append(np.full(len(at), i))
                own = pa.array(np.concatenate(owner))
                columns = [
                    pa.array(np.concatenate(names).view(np.int64)),
                    batch["row"].take(own),
                    batch["doc_id"].take(own),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "row", "doc_id", "start"])

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole):
                words = words_of(batch["text"])
                left, gone = [], []
                for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    covered = _covered(high - low, batch["begins"][i], batch["ends"][i])
                    if batch["copied"][i].as_py() and high - low >= size:
                        covered[:] = True
                    kept = low + np.flatnonzero(~covered)
                    text = b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[kept], words.end[kept]))
                    left.append(text.decode())
                    gone.append(int(covered.sum()))
                columns = [batch["doc_id"], pa.array(np.diff(words.first)), pa.array(gone, pa.int64()), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return run


def _written(frame: DataFrame) -> DataFrame:
    """Write a large intermediate table, compressed, to the shared scratch folder."""
    path = scratch_path(frame.sparkSession, "passages")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _spans(pieces: DataFrame) -> DataFrame:
    """Merged spans per document; a document's pieces are bounded by its length."""
    grouped = pieces.groupBy("row").agg(F.collect_list("piece").alias("pieces"))
    split = grouped.select("row", F.col("pieces.start").alias("starts"), F.col("pieces.span").alias("spans"))
    return cut_lineage(split.mapInArrow(_merge, "row long, begins array<int>, ends array<int>")).withColumnRenamed("row", "_row")


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove words covered by a ``size``-word window that a document with a smaller id has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept
    joined by single spaces.  All windows are judged on the input.

    A null or empty text has no words.  Texts shorter than a window stay whole.  Rows
    with a null doc_id neither lose words nor cause others to.  Rows that repeat a
    doc_id never remove each other's words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    # Whole copies lose every word, so only the first of each class takes part in the search.
    sequences = texts.where("doc_id is not null").mapInArrow(_sequences, "row long, doc_id long, name long, n_words long")
    sequences = cut_lineage(sequences.where(F.col("n_words") >= size))
    classes = sequences.groupBy("name", "n_words").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = sequences.join(classes, ["name", "n_words"]).where("doc_id > first").select(F.col("row").alias("_copy"))
    copies = small_side(cut_lineage(copies.distinct()))
    marked = texts.join(copies, F.col("row") == F.col("_copy"), "left")
    single = marked.where("_copy is null and doc_id is not null").drop("_copy")

    symbols = _written(single.mapInArrow(_symbols, "symbol long, row long, doc_id long, start int, span int"))
    shared = symbols.groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = shared.where("low < high").select("symbol")
    piece = F.struct("start", "span").alias("piece")
    suspected = small_side(_spans(symbols.join(shared, "symbol").select("row", piece)))

    near = single.join(suspected, F.col("row") == F.col("_row"))
    near = near.select("row", "doc_id", "text", "begins", "ends")
    found = _written(near.mapInArrow(_windows(size), "window long, row long, doc_id long, start int"))
    owners = found.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    later = found.join(owners.select("window", "low"), "window").where("doc_id > low")
    removed = small_side(_spans(later.select("row", F.struct("start", F.lit(size).alias("span")).alias("piece"))))

    joined = marked.join(removed, F.col("row") == F.col("_row"), "left")
    joined = joined.select("doc_id", "text", "begins", "ends", F.col("_copy").isNotNull().alias("copied"))
    return joined.mapInArrow(_remove(size), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a checksum of the text that is left."""
    left = remove_repeated_passages(spark.read.parquet(table_path(folder, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
