"""Near-duplicate documents by b-bit MinHash.

Documents are sets of five-word shingles.  Of each set's 128 minima only the two
lowest bits are kept, packed in four 64-bit words; 25 bands of five whole minima
propose pairs.  Bit counts of the packed words estimate each pair's similarity,
corrected for minima that agree by chance, and only pairs near the threshold are
compared on their full sets.  Large buckets are then compared in full where they
are not one group yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.buckets import join_large_buckets
from chatlens.llm.graph import components, cut_lineage, small_side
from chatlens.llm.shingles import MINIMA, distinct_pairs, set_names, shingle_sets, signatures
from chatlens.llm.words import bounded, mix
from chatlens.sources.tables import table_path

SHINGLE_WORDS = 5
BAND_ROWS = 5
BANDS = 25
#: Members of a bucket are first compared with the bucket's first document and with so
#: many members before them, in the order of their packed signatures.  That is all of a
#: bucket of up to ``NEAR_SMALL + 1`` members.
NEAR_SMALL, NEAR_LARGE = 15, 3

_SKETCH = "id long, n_shingles long, name long, packed array<long>, bands array<long>"


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).view(np.int64).ravel())


def _packed(minima: np.ndarray) -> np.ndarray:
    low = (minima & np.uint32(3)).astype(np.uint64).reshape(len(minima), -1, 32)
    return np.bitwise_or.reduce(low << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2)


def _band_names(minima: np.ndarray) -> np.ndarray:
    out = np.empty((len(minima), BANDS), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for band in range(BANDS):
            name = np.full(len(minima), band + 1, dtype=np.uint64)
            for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                name = mix(name + minima[:, k])
            out[:, band] = name
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in bounded(whole):
            values, first = shingle_sets(batch["text"], SHINGLE_WORDS)
            minima = signatures(values, first, MINIMA)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(np.diff(first)),
                    pa.array(set_names(values, first).view(np.int64)),
                    _lists(_packed(minima)),
                    _lists(_band_names(minima)),
                ],
                names=["id", "n_shingles", "name", "packed", "bands"],
            )


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within runs of equal ``key``; rows come sorted by key and signature."""
    kept: pa.RecordBatch | None = None
    for batch in batches:
        fresh = 0 if kept is None else kept.num_rows
        if kept is not None:
            batch = pa.concat_batches([kept, batch])
        key, rep, hub, size = (batch[c].to_numpy() for c in ("key", "rep", "hub", "size"))
        left, right = [hub[fresh:]], [rep[fresh:]]
        for lag in range(1, NEAR_SMALL + 1):
            low = min(max(fresh, lag), len(key))
            if low < lag:
                break
            near = key[low:] == key[low - lag : len(key) - lag]
            if lag > NEAR_LARGE:
                near &= size[low:] <= NEAR_SMALL + 1
            left.append(rep[low - lag : len(key) - lag][near])
            right.append(rep[low:][near])
        a, b = distinct_pairs(np.concatenate(left), np.concatenate(right))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        kept = batch.slice(max(0, batch.num_rows - NEAR_SMALL))


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole, "text_b"):
                left, at = shingle_sets(batch["text_a"], SHINGLE_WORDS)
                right, to = shingle_sets(batch["text_b"], SHINGLE_WORDS)
                linked = np.zeros(batch.num_rows, dtype=bool)
                for i in range(batch.num_rows):
                    x, y = left[at[i] : at[i + 1]], right[to[i] : to[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    return confirm


def estimated_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity from two packed two-bit signatures.

    A quarter of unequal minima agree in their two lowest bits; the share of
    agreeing positions is corrected for them.
    """
    pairs_of_bits = F.lit(0x5555555555555555)
    unequal = F.lit(0)
    for k in range(MINIMA // 32):
        bits = F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k)))
        unequal = unequal + F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(pairs_of_bits))
    return (F.lit(1.0) - unequal / F.lit(float(MINIMA)) - F.lit(0.25)) / F.lit(0.75)


def estimate_floor(percent: int) -> float:
    """Five standard errors of the estimate below the threshold."""
    share = percent / 100
    agree = share + (1 - share) / 4
    return share - 5 * (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable by links, itself included) and ``kept`` (whether that is its own).

    Null, empty and white-space texts have no shingles and link with nothing; a
    text of one to four words has one shingle, its whole word sequence.  Rows with
    a null doc_id link with nothing, have a null component and are kept.  Rows that
    repeat a doc_id are one document and share its component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch, _SKETCH))
    # Equal sets are one class from here on, so thousands of copies cost one row.
    classes = cut_lineage(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("name", "n_shingles")
        .agg(F.min("id").alias("rep"), F.first("packed").alias("packed"), F.first("bands").alias("bands"))
    )
    banded = classes.select("rep", "packed", F.posexplode("bands").alias("band", "key")).select(
        "key", "rep", F.get("packed", F.col("band") % 4).alias("place")
    )
    shared = banded.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("size")).where("size > 1")
    proposed = (
        banded.join(shared, "key")
        .repartitionByRange("key", "place")
        .sortWithinPartitions("key", "place")
        .select("key", "rep", "hub", "size")
        .mapInArrow(_bucket_pairs, "a long, b long")
        .distinct()
    )
    packed = classes.select("rep", "packed")
    pairs = cut_lineage(
        proposed.join(packed.toDF("a", "packed_a"), "a")
        .join(packed.toDF("b", "packed_b"), "b")
        .where(estimated_similarity(F.col("packed_a"), F.col("packed_b")) >= estimate_floor(percent))
        .select("a", "b")
    )
    members = cut_lineage(banded.join(shared.where(F.col("size") > NEAR_SMALL + 1), "key").select("key", F.col("rep").alias("id")).distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(members.select("id"))
    wanted = cut_lineage(asked.distinct())
    compared = texts.join(small_side(wanted), "id", "left_semi")
    links = (
        pairs.join(compared.toDF("a", "text_a"), "a")
        .join(compared.toDF("b", "text_b"), "b")
        .mapInArrow(_confirm(percent), "a long, b long")
    )
    groups = join_large_buckets(members, components(links), compared, shingle_sets, percent)
    reached = groups.withColumnRenamed("id", "rep")
    named = classes.join(reached, "rep", "left").select(
        "name", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")
    )
    rows = sketches.select("id", "n_shingles", "name").join(named, ["name", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % shared shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), percent=85)
