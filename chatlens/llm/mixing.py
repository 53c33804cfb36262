"""Mix a corpus to target weights: iterative proportional fitting, then calibrated sampling.

Token counts per combination of source, language and topic form a small table of
cells.  Each sweep rescales the cells so that one marginal after the other meets
its target; the result is a sampling probability per cell.  Documents are drawn by
a hash of their id, so a repeated run or task draws the same ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.sources.tables import table_path

#: Targets are token shares raised to this power: large groups shrink, small ones grow.
TEMPER = 0.7
#: Share of all tokens that the mixture has.
KEEP_SHARE = 0.5
TOLERANCE = 0.001
SWEEPS_PER_CHECK, MAX_CHECKS = 4, 8
#: Up to so many cells are raked in one task; more are shuffled for every marginal.
ONE_TASK_CELLS = 100_000


def count_tokens(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of a text, for corpora without topic labels."""
    size = F.length(text)
    bars = size - F.length(F.translate(text, "|", ""))
    return (
        F.when(bars * 50 > size, "tables")
        .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("://")), "contacts and links")
        .when(size >= 8000, "long form")
        .when(size >= 1000, "articles")
        .otherwise("notes")
    )


def tempered(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """Target weight per value of a dimension: its tokens to the given power."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep_share: float = KEEP_SHARE) -> DataFrame:
    """Fit a sampling ``probability`` per cell so that kept tokens meet every target marginal.

    ``cells`` has the dimensions and ``tokens``.  ``targets`` has, per dimension, a
    table of its values with weights ``target`` of any scale; a value without a
    target, or with a null, negative or zero one, is not sampled.  Probabilities end
    at one: where a target asks for more tokens than there are, all are kept and the
    other groups are fitted around them.
    """
    fitted = cells
    for name, table in targets.items():
        wanted = table.where("target > 0").groupBy(F.col(name).alias("_value")).agg(F.max("target").alias("_target"))
        fitted = fitted.join(wanted, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
        fitted = fitted.withColumnRenamed("_target", f"_target_{name}")
    fitted = cut_lineage(fitted.withColumn("_weight", F.lit(1.0)))
    few = fitted.limit(ONE_TASK_CELLS + 1).count() <= ONE_TASK_CELLS
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale = {name: fitted.select(name, f"_target_{name}").distinct().agg(F.sum(f"_target_{name}")).first()[0] for name in targets}
    kept = F.col("tokens") * F.least(F.lit(1.0), "_weight")
    want = {name: F.col(f"_target_{name}") * (keep_share * total / (scale[name] or 1.0)) for name in targets}
    before = None
    fitted = fitted.coalesce(1) if few else fitted
    for _ in range(MAX_CHECKS):
        for _ in range(SWEEPS_PER_CHECK):
            for name in targets:
                now = F.sum(kept).over(Window.partitionBy(name))
                # A weight far above one keeps all of a cell; the bounds keep it finite.
                fitted = fitted.withColumn("_weight", F.greatest(F.lit(1e-9), F.least(F.lit(1e9), F.col("_weight") * want[name] / now)))
        fitted = cut_lineage(fitted)
        fitted = fitted.coalesce(1) if few else fitted
        off = [F.abs(F.sum(kept).over(Window.partitionBy(name)) / want[name] - 1) for name in targets]
        worst = fitted.select(F.greatest(*off, F.lit(0.0)).alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst < TOLERANCE or before is not None and abs(before - worst) < TOLERANCE / 10:
            break
        before = worst
    return fitted.select(*targets, F.least(F.lit(1.0), "_weight").alias("probability"))


def mix_documents(
    docs: DataFrame,
    topic: Column | None = None,
    targets: Mapping[str, DataFrame] | None = None,
    keep_share: float = KEEP_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Give every document its sampling probability and draw the mixture.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``.  ``topic`` defaults
    to the form of the text, and ``targets`` (by ``source``, ``lang`` and ``topic``) to
    tempered token shares.  Returns all rows and columns with ``topic``, ``n_tokens``,
    ``probability`` and ``sampled``, which replace columns of these names.

    A null source or language is a group of its own.  Texts without words weigh
    nothing and are not sampled.  Rows that repeat a doc_id are drawn together; rows
    with a null doc_id are drawn by their text.
    """
    added = {"topic", "n_tokens", "probability", "sampled"}
    topic = topic_of(F.col("text")) if topic is None else topic
    rows = docs.select(
        F.struct("*").alias("_row"),
        "source",
        "lang",
        F.coalesce(topic, F.lit("notes")).alias("topic"),
        count_tokens(F.col("text")).alias("n_tokens"),
    )
    cells = rows.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("tokens"))
    cells = cut_lineage(cells.where("tokens > 0"))
    targets = targets or {name: tempered(cells, name) for name in ("source", "lang", "topic")}
    chances = rake(cells, targets, keep_share).select("source", "lang", "topic", "probability")
    chances = chances.toDF("_source", "_lang", "_topic", "_chance")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in ("source", "lang", "topic")]
    own = F.when(F.col("_row.doc_id").isNull(), F.col("_row.text"))
    place = F.pmod(F.xxhash64("_row.doc_id", own, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("_chance", F.lit(0.0))).otherwise(0.0)
    kept = [F.col(f"_row.`{name}`") for name in docs.columns if name not in added]
    return (
        rows.join(small_side(chances), same[0] & same[1] & same[2], "left")
        .withColumn("probability", probability)
        .select(*kept, "topic", "n_tokens", "probability", (place < F.col("probability")).alias("sampled"))
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document under tempered source, language and topic targets."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
