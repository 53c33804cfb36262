"""Quality classifier: Naive Bayes ratios as features of a linear support vector machine.

Features are presence indicators of n-grams, of two kinds: words (one and two in
a row), and the forms of words (one to four in a row).  A form tells whether a
word is in capitals, which signs it ends with, and whether it repeats what stood
shortly before, so the model sees layout and repetition in any language.

Counts of every labelled document give each n-gram's log-count ratio between the
classes.  The support vector machine then fits weights for the scaled indicators
of a bounded sample by dual coordinate descent, and a logistic curve turns its
margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.llm.words import bounded, mix, words_of
from chatlens.sources.tables import table_path

BUCKETS = 1 << 17
#: Labelled documents of each class that the support vector machine is fitted on, about.
FIT_ROWS_PER_CLASS = 6_000
ACCEPT_SCORE = 0.3
_BATCH_BYTES = 1 << 20
_REPEAT_REACH = 16


class QualityModel(NamedTuple):
    """A weight per n-gram bucket; ``ratio`` scales the indicators, ``slope`` and ``shift`` the margin."""

    weight: np.ndarray
    ratio: np.ndarray
    bias: float
    slope: float
    shift: float


def _forms(words) -> np.ndarray:
    """One number per word for its capitals, ending and nearness to a repeat."""
    data, start, end = words.data, words.start, words.end
    small = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80), out=small[1:])
    first, last = data[start], data[end - 1]
    before = np.where(end - start > 1, data[np.maximum(end - 2, 0)], 0)
    letter = lambda x: (x >= 0x80) | ((x | 0x20) >= ord("a")) & ((x | 0x20) <= ord("z"))
    plain = lambda x: np.where(letter(x), 1, np.where((x >= ord("0")) & (x <= ord("9")), 2, x)).astype(np.uint64)
    capitals = (small[end] == small[start]).astype(np.uint64) + ((first >= ord("A")) & (first <= ord("Z")))
    repeats = np.zeros(len(start), dtype=bool)
    for lag in range(1, _REPEAT_REACH + 1):
        same = words.hash[lag:] == words.hash[: len(start) - lag]
        if len(same) > 2:
            repeats[lag + 2 :] |= same[2:] & same[1:-1] & same[:-2]
    parts = (plain(first), plain(before), plain(last), capitals, repeats.astype(np.uint64))
    return mix(sum(part << np.uint64(9 * k) for k, part in enumerate(parts)) + np.uint64(1))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, and where each text's buckets begin."""
    words = words_of(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    found = []
    with np.errstate(over="ignore"):
        for unit, longest, salt in ((words.hash, 2, 11), (_forms(words), 4, 23)):
            name = np.full(len(unit), salt, dtype=np.uint64)
            for n in range(1, longest + 1):
                size = len(unit) - n + 1
                if size <= 0:
                    break
                name = mix(name[:size] * np.uint64(3) + unit[n - 1 :])
                inside = owner[:size] == owner[n - 1 :]
                found.append((owner[:size] * np.uint64(BUCKETS) + name % np.uint64(BUCKETS))[inside])
    every = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    if len(every):
        every = every[np.r_[True, every[1:] != every[:-1]]]
    first = np.searchsorted(every, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(BUCKETS))
    return (every % np.uint64(BUCKETS)).astype(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the documents of either class that hold it; the last bucket counts documents."""
    seen = np.zeros((2, BUCKETS + 1), dtype=np.int64)
    for whole in batches:
        for batch in bounded(whole, most=_BATCH_BYTES):
            bucket, first = indicators(batch["text"])
            good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
            each = np.repeat(good, np.diff(first))
            for kind in (False, True):
                seen[int(kind), :BUCKETS] += np.bincount(bucket[each == kind], minlength=BUCKETS)
                seen[int(kind), BUCKETS] += int((good == kind).sum())
    full = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(full), pa.array(seen[0, full]), pa.array(seen[1, full])], names=["bucket", "bad", "good"]
    )


def _descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, passes: int = 12):
    """Dual coordinate descent for the hinge loss; the bias is a feature of value one."""
    weight, bias = np.zeros(BUCKETS), 0.0
    dual = np.zeros(len(rows))
    norm = np.array([v @ v + 1.0 for v in values])
    draw = np.random.default_rng(1)
    for _ in range(passes):
        moved = 0.0
        for i in draw.permutation(len(rows)):
            slope = sign[i] * (weight[rows[i]] @ values[i] + bias) - 1.0
            now = min(max(dual[i] - slope / norm[i], 0.0), cost[i])
            if now != dual[i]:
                step = (now - dual[i]) * sign[i]
                weight[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(now - dual[i]))
                dual[i] = now
        if moved < 1e-3:
            break
    return weight, bias


def _logistic(margin: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that gives labels their likelihood; ``count`` weighs the rows."""
    slope, shift = 1.0, 0.0
    total = count.sum()
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        error, spread = count * (chance - good), count * chance * (1 - chance)
        # A small ridge keeps the slope finite when the classes are separable.
        grad = np.array([error @ margin + 1e-3 * total * slope, error.sum()])
        curve = np.array([[spread @ margin**2 + 1e-3 * total, spread @ margin], [spread @ margin, spread.sum() + 1e-9 * total]])
        step = np.linalg.solve(curve, grad)
        slope, shift = slope - step[0], shift - step[1]
        if abs(step).max() < 1e-6:
            break
    return float(max(slope, 1e-6)), float(shift)


def _scaled(bucket: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    value = ratio[bucket]
    return value / max(float(np.sqrt(value @ value)), 1e-12)


def _fit(ratio: np.ndarray, totals: tuple[int, int]):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, good = [], []
        for whole in batches:
            for batch in bounded(whole, most=_BATCH_BYTES):
                bucket, first = indicators(batch["text"])
                rows += [bucket[a:b].astype(np.int32) for a, b in zip(first[:-1], first[1:])]
                good += batch["good"].to_pylist()
        kind = np.array(good, dtype=bool)
        weight, bias, slope, shift = np.zeros(BUCKETS), 0.0, 1.0, 0.0
        if len(rows):
            values = [_scaled(row, ratio) for row in rows]
            own = np.array([max(1, (~kind).sum()), max(1, kind.sum())])
            weight, bias = _descend(rows, values, np.where(kind, 1.0, -1.0), len(rows) / (2.0 * own[kind.astype(int)]))
            margin = np.array([weight[r] @ v + bias for r, v in zip(rows, values)])
            slope, shift = _logistic(margin, kind.astype(float), (np.array(totals) / own)[kind.astype(int)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([weight.astype(np.float32)], pa.list_(pa.float32())), *(pa.array([float(x)]) for x in (bias, slope, shift))],
            names=["weight", "bias", "slope", "shift"],
        )

    return fit


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows_per_class: int = FIT_ROWS_PER_CLASS) -> QualityModel:
    """Learn from documents whose ``labels.quality`` is 1 (good) or 0.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``.  Ratios count every labelled document; the support vector machine
    reads about ``fit_rows_per_class`` documents of each class, drawn by a hash of
    their text, in one task.  Null ids and qualities teach nothing, and a document
    with both labels counts as bad.  Without labels, every score is one half.
    """
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    judged = small_side(cut_lineage(judged.agg((F.min("quality") > 0).alias("good"))))
    known = docs.select("doc_id", "text").join(judged, "doc_id").select("text", "good")
    counted = known.mapInArrow(_count, "bucket long, bad long, good long").groupBy("bucket")
    # At most one row per bucket reaches the driver.
    found = counted.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, found["bucket"]] = found[["bad", "good"]].to_numpy().T
    bad, good = (int(x) for x in seen[:, BUCKETS])
    share = (seen[:, :BUCKETS] + 1.0) / (seen[:, BUCKETS:] + 2.0)
    ratio = np.log(share[1] / share[0]) if bad and good else np.zeros(BUCKETS)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.when(F.col("good"), fit_rows_per_class / max(1, good)).otherwise(fit_rows_per_class / max(1, bad))
    sample = known.where(place < wanted).repartition(1)
    row = sample.mapInArrow(_fit(ratio, (bad, good)), "weight array<float>, bias double, slope double, shift double").first()
    if row is None:
        return QualityModel(np.zeros(BUCKETS), ratio, 0.0, 1.0, 0.0)
    return QualityModel(np.array(row["weight"]), ratio, row["bias"], row["slope"], row["shift"])


def with_quality_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Append the likelihood, 0 to 1, that a document is good, from its whole text alone.

    Null and empty texts get the score of a text without any n-gram.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.weight * model.ratio, model.ratio**2, model.bias, model.slope, model.shift))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight, square, bias, slope, shift = shared.value
        for texts in batches:
            out = [np.zeros(0)]
            for batch in bounded(pa.RecordBatch.from_arrays([texts], names=["text"]), most=_BATCH_BYTES):
                bucket, first = indicators(batch["text"])
                total = np.zeros((2, len(bucket) + 1))
                np.cumsum(weight[bucket], out=total[0, 1:])
                np.cumsum(square[bucket], out=total[1, 1:])
                top, norm = total[:, first[1:]] - total[:, first[:-1]]
                margin = top / np.sqrt(np.maximum(norm, 1e-24)) + bias
                out.append(1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30))))
            yield pa.array(np.concatenate(out))

    from pyspark.sql.functions import arrow_udf

    return docs.withColumn(column, arrow_udf(_typed(score), "double")("text"))


def _typed(function):
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return function


def held_out_fifth(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit_quality_model(docs, labels.where(~held_out_fifth()))
    return with_quality_score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out_fifth().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
