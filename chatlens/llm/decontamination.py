"""Find benchmark items inside documents, with DataFrame functions only.

A short item within a long document has almost no similarity to the whole
document, so the search asks for containment instead: the chance that the
shingle of an item with the smallest hash also occurs in a document is the share
of the item that the document holds.  Items are partitioned by size, each size
with its own number of such minima, so that even an item at the threshold is
missed with a chance below one in a hundred thousand.  Documents that hold any of
an item's minima are then compared with all of its shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.sources.tables import table_path

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Largest number of shingles in a size class, and the minima kept for its items.
#: All shingles of the smallest items are kept.
SIZE_CLASSES = ((8, 8), (64, 8), (512, 10), (1 << 31, 12))


def with_shingles(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Append an array of hashes of all five-word shingles of the lower-cased text, repeated ones included."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    word = lambda i: F.get("_words", i)
    named = F.transform(
        F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(word(i + k) for k in range(SHINGLE_WORDS))),
    )
    none = F.array().cast("array<bigint>")
    enough = F.size("_words") >= SHINGLE_WORDS
    return frame.withColumn("_words", words).withColumn(name, F.when(enough, named).otherwise(none)).drop("_words")


def _minima(size: Column) -> Column:
    kept = F.lit(SIZE_CLASSES[-1][1])
    for most, minima in reversed(SIZE_CLASSES[:-1]):
        kept = F.when(size <= most, minima).otherwise(kept)
    return kept


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and benchmark items whose shingles the document holds to at least ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``item_shingles`` and ``shared_shingles``.

    Texts of fewer than five words, empty and null ones match nothing.  Rows that
    repeat an item count once; an item_id with several texts is several items.  Rows
    that repeat a doc_id are one document; rows with a null doc_id are left out.
    """
    items = with_shingles(benchmark.select("item_id", "text").distinct(), "text", "shingles")
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), F.array_distinct("shingles").alias("shingles"))
    items = cut_lineage(items.where(F.size("shingles") > 0))
    # The smallest of differently seeded hashes are independent draws from the item's shingles.
    minimum = lambda seed: F.array_min(
        F.transform("shingles", lambda s: F.struct(F.xxhash64(s, seed).alias("rank"), s.alias("shingle")))
    )["shingle"]
    drawn = F.transform(F.sequence(F.lit(1), _minima(F.size("shingles"))), minimum)
    anchors = F.when(F.size("shingles") <= SIZE_CLASSES[0][0], F.col("shingles")).otherwise(drawn)
    anchors = cut_lineage(items.select("item", F.explode(F.array_distinct(anchors)).alias("shingle")))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    # explode() would filter out empty arrays first, below the projection that names the words, and
    # cut the text again for every shingle; the null rows of explode_outer() find no partner.
    held = with_shingles(texts, "text", "shingles").select("doc_id", F.explode_outer("shingles").alias("shingle"))
    candidates = cut_lineage(held.join(small_side(anchors), "shingle").select("doc_id", "item").distinct())
    found = cut_lineage(candidates.select("doc_id").distinct())
    near = with_shingles(texts.join(small_side(found), "doc_id", "left_semi"), "text", "shingles")
    every = cut_lineage(items.select("item", "item_id", F.size("shingles").alias("item_shingles"), F.explode("shingles").alias("shingle")))
    shared = (
        near.select("doc_id", F.explode_outer(F.array_distinct("shingles")).alias("shingle"))
        .join(small_side(every), "shingle")
        .select("doc_id", "item", "item_id", "item_shingles", "shingle")
        .distinct()
        .groupBy("doc_id", "item", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .where(F.col("shared_shingles") >= F.lit(containment) * F.col("item_shingles"))
    )
    return shared.join(candidates, ["doc_id", "item"], "left_semi").drop("item")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    tables = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return contaminated_documents(*tables)
