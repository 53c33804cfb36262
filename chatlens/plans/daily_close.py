"""Daily close: merge each feed day into the history, bring sessions up to date and report the totals.

The state folder holds messages and sessions in buckets by pair.  Closing a day adds the new
and changed messages to the history, whose earlier files stay as they are; a message counts as
its latest day has it.  Sessions are built again only for pairs with such messages, and only
their buckets are written; each day's manifest says where everything lies.  A day is finished
once its commit record is written, so a stopped run goes on with the first unfinished day, and
any past day can be run again from the state before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions.timecols import US_PER_DAY, micros_between
from chatlens.llm.graph import small_side
from chatlens.operators.clean import CHAT_LOG_COLUMNS, PAIR
from chatlens.operators.features import ACTIVE_DAYS, FEATURE_COLUMNS, add_derived_features, number_sessions, session_table
from chatlens.operators.feed import chat_feed_ingest, quarantined_deliveries
from chatlens.schema import CHAT_LOG
from chatlens.sources import versions

#: Messages of a bucket, about; the number of buckets is fixed once a state folder is begun.
BUCKET_ROWS = 20_000_000

#: A day's message ids and pairs, and all replaced versions, are broadcast up to this size.
BROADCAST_BYTES = 128 << 20

#: The folder of each table's bucket and day.
Manifest = dict[tuple[str, tuple[int, int]], str]


#: History rows carry the day that brought them, 0 for those from before the first one.
HISTORY = T.StructType([*CHAT_LOG.fields, T.StructField("_day", T.IntegerType())])


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, folder: str) -> Manifest:
    """Where each bucket of each table lies; the history has a row per bucket and day that added to it."""
    stored = spark.read.schema("table string, bucket int, day int, folder string").parquet(f"{folder}/manifest")
    return {(r.table, (r.bucket, r.day or 0)): r.folder for r in stored.collect()}


def _buckets_of(manifest: Manifest) -> int:
    return next(bucket for table, (bucket, _) in manifest if table == "count")


def _read(spark: SparkSession, manifest: Manifest, table: str, buckets: set[int] | None = None) -> DataFrame:
    """The rows of the given buckets (all by default) of a table; the history with every version of a message."""
    schema = HISTORY if table == "history" else session_table(spark.createDataFrame([], CHAT_LOG)).schema
    paths = [
        f"{folder}/{table}/bucket={b}" for (name, (b, _)), folder in manifest.items() if name == table and (buckets is None or b in buckets)
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _latest(spark: SparkSession, manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Those of the given history rows that no later day has replaced."""
    changes = sorted({f"{folder}/changes" for (table, (_, day)), folder in manifest.items() if table == "history" and day})
    if not changes:
        return rows.select(*CHAT_LOG_COLUMNS)
    replaced = spark.read.schema("seq long, _new boolean, _day int").parquet(*changes).where("not _new")
    replaced = small_side(replaced.select(F.col("seq").alias("_seq"), F.col("_day").alias("_until")), BROADCAST_BYTES)
    later = (F.col("seq") == F.col("_seq")) & (F.coalesce("_day", F.lit(0)) < F.col("_until"))
    return rows.join(replaced, later, "left_anti").select(*CHAT_LOG_COLUMNS)


def _write(frame: DataFrame, folder: str, table: str, buckets: int) -> set[int]:
    """Write a table by bucket; returns the buckets that have rows.  Large buckets get several files."""
    keyed = frame.withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket")
    keyed.write.partitionBy("bucket").parquet(f"{folder}/{table}")
    stored = frame.sparkSession.read.schema(keyed.schema).parquet(f"{folder}/{table}")
    return {r.bucket for r in stored.select("bucket").distinct().collect()}


def _finish(spark: SparkSession, manifest: Manifest, folder: str) -> None:
    rows = [(table, bucket, day, where) for (table, (bucket, day)), where in manifest.items()]
    spark.createDataFrame(rows, "table string, bucket int, day int, folder string").coalesce(1).write.parquet(f"{folder}/manifest")


def begin_books(spark: SparkSession, root: str, log: DataFrame, buckets: int | None = None) -> None:
    """Begin a state folder with the message history as it stands before the first feed day."""
    buckets = buckets or 4 + log.count() // BUCKET_ROWS
    folder, attempt = versions.begin(root, 0)
    rows = log.select(*CHAT_LOG_COLUMNS).dropDuplicates(["seq"]).withColumn("_day", F.lit(0))
    manifest = {("count", (buckets, 0)): folder}
    manifest |= {("history", (b, 0)): folder for b in _write(rows, folder, "history", buckets)}
    sessions = session_table(_read(spark, manifest, "history"))
    manifest |= {("sessions", (b, 0)): folder for b in _write(sessions, folder, "sessions", buckets)}
    _finish(spark, manifest, folder)
    versions.commit(spark, root, 0, attempt)


def _version(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def _changes(known: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates that add or change a message, with ``_new`` and the pair ``_from`` that had it."""
    old = known.select(F.struct(*CHAT_LOG_COLUMNS).alias("_old"), F.col("seq"))
    joined = updates.select(*CHAT_LOG_COLUMNS).join(old, "seq", "left")
    same = F.struct(*CHAT_LOG_COLUMNS).eqNullSafe(F.col("_old"))
    changed = joined.where(F.col("_old").isNull() | ~same)
    before = F.struct(*[F.col(f"_old.{c}").alias(c) for c in PAIR])
    return changed.select(
        *CHAT_LOG_COLUMNS, F.col("_old").isNull().alias("_new"), F.when(F.col("_old").isNotNull(), before).alias("_from")
    )


def _add(spark: SparkSession, manifest: Manifest, changes: DataFrame, folder: str, day: int) -> Manifest:
    """Add a day's messages to the history and renew the sessions of their pairs; returns the manifest after it."""
    buckets = _buckets_of(manifest)
    pairs = changes.select(F.explode(F.array(F.struct(*PAIR), "_from")).alias("pair")).where("pair is not null").select("pair.*").distinct()
    touched = {r.b for r in pairs.select(_bucket(buckets).alias("b")).distinct().collect()}
    if not touched:
        return manifest
    added = _write(changes.select(*CHAT_LOG_COLUMNS, "_day"), folder, "history", buckets)
    manifest = manifest | {("history", (b, day)): folder for b in added}
    pairs = small_side(pairs, BROADCAST_BYTES)
    rows = _latest(spark, manifest, _read(spark, manifest, "history", touched).join(pairs, PAIR, "left_semi"))
    others = _read(spark, manifest, "sessions", touched).join(pairs, PAIR, "left_anti")
    renewed = _write(session_table(rows).unionByName(others), folder, "sessions", buckets)
    kept = {key: where for key, where in manifest.items() if key[0] != "sessions" or key[1][0] not in touched}
    return kept | {("sessions", (b, day)): folder for b in renewed}


def day_totals(sessions: DataFrame) -> DataFrame:
    """One row: cleaned messages, sessions, revenue, and pairs active at the latest message."""
    latest = sessions.agg(F.max("conversation_end").alias("_as_of"))
    active = micros_between("conversation_end", "_as_of") <= F.lit(ACTIVE_DAYS * US_PER_DAY)
    active = sessions.crossJoin(F.broadcast(latest)).where(active).select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("active_pairs"))
    totals = sessions.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return totals.crossJoin(active)


def close_day(spark: SparkSession, root: str, deliveries: DataFrame, day: dt.date, keep: bool = True) -> DataFrame:
    """Close one day from the state before it and return its report row.

    With ``keep`` unset the result is not committed: the state stays as it is.
    """
    before = versions.latest(spark, root, below=_version(day))
    if before is None:
        raise ValueError(f"no state under {root}; call begin_books first")
    manifest = _manifest(spark, before[1])
    folder, attempt = versions.begin(root, _version(day))
    midnight = dt.datetime.combine(day, dt.time())
    received = F.col("received_at")
    today = deliveries.where((received >= F.lit(midnight).cast("timestamp_ntz")) & (received < F.lit(midnight + dt.timedelta(days=1)).cast("timestamp_ntz")))

    chat_feed_ingest(today).write.parquet(f"{folder}/updates")
    updates = spark.read.parquet(f"{folder}/updates")
    asked = small_side(updates.select("seq"), BROADCAST_BYTES)
    known = _latest(spark, manifest, _read(spark, manifest, "history").join(asked, "seq", "left_semi"))
    _changes(known, updates).withColumn("_day", F.lit(_version(day))).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    manifest = _add(spark, manifest, changes, folder, _version(day))

    counts = today.agg(F.count(F.lit(1)).alias("deliveries"))
    unusable = quarantined_deliveries(today).agg(F.count(F.lit(1)).alias("quarantined"))
    merged = changes.agg(F.count_if("_new").alias("new_messages"), F.count_if(~F.col("_new")).alias("changed_messages"))
    report = counts.crossJoin(unusable).crossJoin(merged).crossJoin(day_totals(_read(spark, manifest, "sessions")))
    report.select(F.lit(day).alias("close_date"), "*").write.parquet(f"{folder}/report")
    if keep:
        _finish(spark, manifest, folder)
        versions.commit(spark, root, _version(day), attempt)
    return spark.read.parquet(f"{folder}/report")


def daily_close(spark: SparkSession, root: str, log: DataFrame, deliveries: DataFrame, buckets: int | None = None) -> DataFrame:
    """Close every day with deliveries that is not closed yet, and return the reports of all closed days."""
    if versions.latest(spark, root) is None:
        begin_books(spark, root, log, buckets)
    closed = versions.latest(spark, root)[0]
    days = deliveries.select(F.to_date("received_at").alias("day")).where("day is not null").distinct()
    for r in sorted(days.collect()):
        if _version(r.day) > closed:
            close_day(spark, root, deliveries, r.day)
    done = versions.committed(spark, root).where("version > 0").groupBy("version").agg(F.max("attempt").alias("attempt")).collect()
    reports = [f"{root}/v{r.version}-{r.attempt}/report" for r in done]
    if not reports:
        return close_day(spark, root, deliveries, dt.date(1970, 1, 2), keep=False).limit(0)
    return spark.read.parquet(*reports).orderBy("close_date")


def features_at_close(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The session feature table as it stood when ``day`` was closed (by default the last closed day)."""
    current = versions.latest(spark, root, below=_version(day) + 1 if day else None)
    sessions = _read(spark, _manifest(spark, current[1]), "sessions")
    as_of = sessions.agg(F.max("conversation_end").alias("as_of"))
    return add_derived_features(number_sessions(sessions), as_of).select(*FEATURE_COLUMNS)
