"""A sentence encoder learned from the messages themselves.

Words that occur near the same words mean similar things.  Their weighted co-occurrences
are counted in Spark and factorized by alternating least squares, which gives words with
like neighbours like vectors.  A text is the mean of its words' vectors, rare words counting
more, so that two texts can be close without sharing a word.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import words
from chatlens.operators.vocabulary import number_words
from chatlens.session import checkpoint_dir

DIMENSIONS = 64
WINDOW = 5
#: Share of all words at which a word counts half.
COMMON_SHARE = 1e-3
#: Words whose vectors are sent to every task (about 10 MB); rarer ones are joined by shuffle.
FREQUENT_WORDS = 20_000


def word_pairs(texts: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Weighted co-occurrences ``left, right, weight`` of words at most ``window`` places apart.

    A pair at distance d adds 1/d, in both directions.
    """
    near = F.expr(
        f"""flatten(transform(sequence(1, {window}), d -> if(size(_words) > d,
            transform(arrays_zip(slice(_words, 1, size(_words) - d), slice(_words, d + 1, size(_words) - d)),
                      p -> struct(p['0'] AS left, p['1'] AS right, 1D / d AS weight)), array())))"""
    )
    found = texts.select(words(text).alias("_words")).select(F.explode(near).alias("p")).select("p.*")
    found = found.groupBy("left", "right").agg(F.sum("weight").alias("weight"))
    back = found.select(F.col("right").alias("left"), F.col("left").alias("right"), "weight")
    return found.unionByName(back).groupBy("left", "right").agg(F.sum("weight").alias("weight"))


def association(pairs: DataFrame) -> DataFrame:
    """Add ``ppmi``: how much more often two words meet than by chance (log ratio); other pairs are dropped.

    Frequent neighbours are damped, so that rare words do not win by accident.
    """
    sides = pairs.groupBy("left").agg(F.sum("weight").alias("_of"))
    damped = sides.select(F.col("left").alias("right"), F.pow("_of", F.lit(0.75)).alias("_near"))
    total = damped.agg(F.sum("_near").alias("_all"))
    ratio = F.col("weight") * F.col("_all") / (F.col("_of") * F.col("_near"))
    joined = pairs.join(sides, "left").join(damped, "right").crossJoin(F.broadcast(total))
    return joined.select("left", "right", F.log(ratio).alias("ppmi")).where("ppmi > 0")


def fit_word_vectors(texts: DataFrame, text: str = "text", dimensions: int = DIMENSIONS, window: int = WINDOW, seed: int = 42) -> DataFrame:
    """Vectors ``word, n, vector`` of all words that have neighbours, learned from ``texts``.

    Unobserved pairs count as weak evidence against a relation, observed ones as evidence
    for it that grows with their association.  Vectors are centred and have length 1.
    """
    spark = texts.sparkSession
    checkpoint_dir(spark)
    vocabulary = number_words(texts.select(F.explode(words(text)).alias("word"))).checkpoint()
    ids = vocabulary.select("word", "word_id")
    known = association(word_pairs(texts, text, window).checkpoint())
    known = known.join(ids.toDF("left", "left_id"), "left").join(ids.toDF("right", "right_id"), "right")
    known = known.select("left_id", "right_id", F.col("ppmi").cast("float"))
    if known.isEmpty():
        return vocabulary.select("word", "n", F.array().cast("array<float>").alias("vector")).limit(0)
    als = ALS(
        rank=dimensions, maxIter=10, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=seed,
        userCol="left_id", itemCol="right_id", ratingCol="ppmi",
    )
    factors = als.fit(known).userFactors.select(F.col("id").alias("word_id"), array_to_vector(F.col("features").cast("array<double>")).alias("raw"))
    mean = factors.agg(vector_to_array(Summarizer.mean(F.col("raw"))).alias("mean"))
    centred = factors.crossJoin(F.broadcast(mean)).select(
        "word_id", array_to_vector(F.zip_with(vector_to_array("raw"), "mean", lambda x, m: x - m)).alias("centred")
    )
    unit = Normalizer(inputCol="centred", outputCol="unit").transform(centred)
    return unit.join(vocabulary, "word_id").select("word", "n", vector_to_array("unit", "float32").alias("vector"))


def _vector_sums(counts: DataFrame, keys: list[str], weighted: DataFrame) -> DataFrame:
    total = Summarizer.sum(F.col("_vector"), F.col("times") * F.col("_weight")).alias("_sum")
    return counts.join(weighted, "word").groupBy(*keys).agg(total)


def encode_words(
    counts: DataFrame, keys: list[str], vectors: DataFrame, out: str = "embedding", frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """One vector per distinct ``keys`` from rows ``keys, word, times``: the weighted mean of its words, with length 1.

    Keys whose words are all unknown (or null) get a vector of zeros.  Word counts are
    summed and brought together by key before they meet the vectors of frequent words, so
    only counts are shuffled, not one vector per key and word.
    """
    total = vectors.agg(F.sum("n").alias("_total"))
    weighted = vectors.crossJoin(F.broadcast(total)).select(
        "word",
        array_to_vector(F.col("vector").cast("array<double>")).alias("_vector"),
        (F.lit(COMMON_SHARE) / (F.lit(COMMON_SHARE) + F.col("n") / F.col("_total"))).alias("_weight"),
    )
    frequent = vectors.select("word", "n").orderBy(F.desc("n"), "word").limit(frequent_words).select("word")
    counts = counts.groupBy(*keys, "word").agg(F.sum("times").alias("times"))
    near = _vector_sums(counts.repartition(*keys), keys, F.broadcast(weighted.join(F.broadcast(frequent), "word", "left_semi")))
    far = _vector_sums(counts, keys, weighted.join(F.broadcast(frequent), "word", "left_anti"))
    sums = near.unionByName(far).groupBy(*keys).agg(Summarizer.sum(F.col("_sum")).alias("_sum"))
    known = Normalizer(inputCol="_sum", outputCol="_unit").transform(sums)
    size = vectors.select(F.size("vector").alias("_size")).limit(1)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), F.coalesce("_size", F.lit(0)))
    every = counts.select(*keys).distinct().join(known.select(*keys, vector_to_array("_unit", "float32").alias(out)), keys, "left")
    return every.join(F.broadcast(size), F.lit(True), "left").select(*keys, F.coalesce(out, zeros).alias(out))
