"""Find secrets in every version of every document, scanning each content once.

A blob is a content, named by its SHA-256.  The ledger holds one row per blob and
rule version with the spans found, so a later run scans only blobs that are new
and rules that have changed, and joins all findings back to the documents that
hold the blob.  Only DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage
from chatlens.sources.tables import table_path


class Rule(NamedTuple):
    """A pattern whose matches count if ``group`` has at least ``least`` characters.

    Matches are found first and judged after, from left to right without overlap.
    Change ``version`` with the pattern, so that known blobs are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: Spans that start at the same place are listed in the order of their rules.
ASSIGN = Rule(
    "assign",
    1,
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    12,
)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18)
HEX = Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16)
PRIVATE_KEY = Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)
COUNTED = (ASSIGN, ACCESS, HEX)

_SPANS = "array<struct<start:int,end:int>>"


def _places(text: Column, matches: Column, rule: Rule) -> Column:
    """Start and end of each match in code points: the texts between matches give the distances."""
    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
    parts = F.arrays_zip(between.alias("gap"), matches.alias("hit"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        long = F.length(F.regexp_extract(part["hit"], rule.pattern, rule.group)) >= rule.least
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(long, F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, begin, step, lambda done: done["spans"])


def scan_blobs(blobs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows ``blob, rule, version, spans`` of all blob and rule-version pairs not in ``ledger``.

    ``blobs`` has ``blob`` and ``text``, one row per content.
    """
    if ledger is None:
        todo = blobs.withColumn("_seen", F.array().cast("array<string>"))
    else:
        known = ledger.groupBy(F.col("blob").alias("_blob")).agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("_known"))
        todo = blobs.join(known, F.col("blob") == F.col("_blob"), "left")
        todo = todo.select("blob", "text", F.coalesce("_known", F.array().cast("array<string>")).alias("_seen"))
    fresh = lambda rule: ~F.array_contains("_seen", f"{rule.kind}@{rule.version}")
    hits = {
        f"_{rule.kind}": F.when(fresh(rule), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))) for rule in rules
    }
    found = todo.withColumns(hits)
    rows = [
        F.when(
            fresh(rule),
            F.struct(
                F.lit(rule.kind).alias("rule"),
                F.lit(rule.version).alias("version"),
                F.when(F.size(f"_{rule.kind}") > 0, _places(F.col("text"), F.col(f"_{rule.kind}"), rule))
                .otherwise(F.array().cast(_SPANS))
                .alias("spans"),
            ),
        )
        for rule in rules
    ]
    return found.select("blob", F.explode_outer(F.array(*rows)).alias("row")).where("row is not null").select("blob", "row.*")


def _joined(spans: Column, kinds: tuple[Rule, ...]) -> Column:
    chosen = F.filter(spans, lambda s: s["kind"].isin([rule.kind for rule in kinds]))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Secrets per document, and the ledger rows that this run adds.

    ``docs`` needs ``doc_id`` and ``text``; each row is a version of a document.  The
    first result has one row per input row: ``doc_id``, ``blob`` and ``found``, an
    array of ``start, place, kind, end`` in order, where ``place`` is the rule's
    position in ``rules``.  A null text counts as an empty one.  Append the second
    result to the ledger and pass that to the next run.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    added = cut_lineage(scan_blobs(blobs, ledger, rules))
    known = added if ledger is None else added.unionByName(ledger.select(added.columns))
    current = F.lit(False)
    place = F.lit(-1)
    for at, rule in enumerate(rules):
        same = (F.col("rule") == rule.kind) & (F.col("version") == rule.version)
        current, place = current | same, F.when(same, at).otherwise(place)
    each = known.where(current & (F.size("spans") > 0)).select(
        "blob",
        F.transform(
            "spans", lambda s: F.struct(s["start"].alias("start"), place.alias("place"), F.col("rule").alias("kind"), s["end"].alias("end"))
        ).alias("spans"),
    )
    # A blob has at most one row per rule here.
    findings = each.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("found"))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    named = versions.select("doc_id", "blob").join(findings, "blob", "left")
    return named.select("doc_id", "blob", F.coalesce("found", none).alias("found")), added


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found, _ = find_secrets(spark.read.parquet(table_path(folder, "documents")))
    count = lambda rule: F.size(F.filter("found", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")
    return found.select(
        "doc_id",
        *(count(rule) for rule in COUNTED),
        F.sha2(_joined(F.col("found"), COUNTED), 256).alias("base_sha256"),
        _joined(F.col("found"), RULES).alias("spans"),
    )
