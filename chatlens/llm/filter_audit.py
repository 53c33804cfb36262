"""How filters interact when they are applied one after another.

What a set of filters removes together does not depend on their order, so one pass over
the documents is enough: it counts documents by the set of filters that they fail.  From
these counts follows what each coalition of filters removes, and the differences between
coalitions are the steps of every order.  The Hart-Mas-Colell potential of the removal
game, computed recursively from smaller to larger coalitions, gives each filter's Shapley
value: the potential of all filters minus the potential without that one.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage
from chatlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"


def failures(text: str = "text") -> dict[str, Column]:
    """Conditions under which a text fails the filters for length, variety, capitals and symbols."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), 0)
    capitals = F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(whole),
        "D": whole.rlike(SYMBOLS),
    }


def _potentials(removed: str, filters: int) -> Column:
    """Potentials of all coalitions by number, times ``filters`` factorial, which makes them whole numbers.

    A coalition's potential is what it removes plus the potentials of the coalitions with
    one filter less, divided by its size.  Those have smaller numbers.
    """
    bits = ", ".join(str(1 << i) for i in range(filters))
    return F.expr(
        f"""aggregate(sequence(1, {(1 << filters) - 1}), array(0L), (known, s) -> array_append(known,
            ({factorial(filters)} * {removed}[s]
             + aggregate(filter(array({bits}), b -> s & b != 0), 0L, (total, b) -> total + known[s - b])) div bit_count(s)))"""
    )


def filter_interactions(docs: DataFrame, filters: Mapping[str, Column], part: str, losses: Mapping[str, Column]) -> DataFrame:
    """What each filter removes at each step of every order, per value of the column ``part``.

    ``filters`` maps one-letter names to conditions under which a row of ``docs`` is removed;
    a null condition removes nothing.  ``losses`` maps names to conditions that mark rows whose
    removal is to be counted apart, such as good documents.

    One row per part, order of the filters (``filter_order``) and ``step`` from 1: rows ``kept``
    after the step, ``removed`` in it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing its filter only), one column per loss, and ``shapley``: its
    removals summed over all orders.  Null parts count as an empty string.  Without rows
    there are no parts and the result is empty.  Every row counts, repeated ones too.
    """
    names, n = list(filters), len(filters)
    everyone = (1 << n) - 1
    mask = sum((F.when(F.coalesce(fails, F.lit(False)), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    counted = {"rows": F.lit(True), **losses}
    groups = docs.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("failed"), *[c.alias(f"_{name}") for name, c in counted.items()]
    )
    groups = groups.groupBy("part", "failed").agg(*[F.count_if(f"_{name}").alias(name) for name in counted])
    groups = groups.groupBy("part").agg(F.collect_list(F.struct("failed", *counted)).alias("groups"))
    # A part has at most one group per set of filters.  Entry s of each array: rows that fail a filter of coalition s.
    removed = [
        F.expr(f"transform(sequence(0, {everyone}), s -> aggregate(filter(groups, g -> g.failed & s != 0), 0L, (t, g) -> t + g.{name}))").alias(name)
        for name in counted
    ]
    games = groups.select("part", F.expr("aggregate(groups, 0L, (t, g) -> t + g.rows)").alias("total"), *removed)
    games = games.select("*", _potentials("rows", n).alias("potential"))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[k] for k in order), step, 1 << i, before))
            before |= 1 << i
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    at = lambda name, coalition: F.get(F.col(name), F.expr(coalition))
    gone = lambda name: at(name, "before + own") - at(name, "before")
    # The table of steps depends on the number of filters only.
    return games.join(F.broadcast(steps)).select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - at("rows", "before + own")).alias("kept"),
        gone("rows").alias("removed"),
        (at("rows", "own") - gone("rows")).alias("redundant"),
        (at("rows", f"{everyone}") - at("rows", f"{everyone} - own")).alias("unique_fails"),
        *[gone(name).alias(name) for name in losses],
        (at("potential", f"{everyone}") - at("potential", f"{everyone} - own")).alias("shapley"),
    )


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of five quality filters per language: length, variety, capitals, symbols and repeated texts.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``quality`` and ``toxic`` of
    some documents, and removed good and toxic ones are counted apart.  A null text counts as
    an empty one.  A row with a null ``doc_id`` is no repetition and has no label.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("_good"), F.max("toxic").alias("_toxic"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    flags = cut_lineage(docs.select("doc_id", "lang", digest, *[fails.alias(name) for name, fails in failures().items()]))
    # Equal texts meet as digests, reduced to their smallest id before the shuffle; the answer returns by id.
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    flags = flags.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    conditions = {name: F.col(name) for name in failures()} | {"E": F.col("first").isNull() & F.col("doc_id").isNotNull()}
    return filter_interactions(flags, conditions, "lang", {"good_lost": F.col("_good") == 1, "toxic_lost": F.col("_toxic") == 1})


def quality_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents in ``folder``."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return audit_documents(docs, labels)
