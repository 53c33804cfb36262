"""Profile records from model replies, saved-profile checks and the profile cache.

A profile has six text fields.  Replies arrive per transcript chunk and
attempt; each chunk's latest successful reply is parsed, the chunks of a
pair are merged field by field into sorted, de-duplicated sentences, and
the result is validated.  The cache keeps one valid profile per pair key;
a valid saved profile is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.profile_json import (
    MARKER,
    PROFILE_FIELDS,
    compute_once,
    field_acceptable,
    field_string,
    fields_usable,
    json_object,
    profile_valid,
    unfenced,
)
from chatlens.functions.text import ordered_join, pair_key, unicode_trim


def parse_reply(responses: DataFrame, text: str = "response") -> DataFrame:
    """Add ``_obj`` (parsed reply), ``_fenced`` and ``_body`` (the JSON text that parsed)."""
    trimmed = unicode_trim(F.col(text))
    direct = json_object(trimmed)
    body = unfenced(trimmed)
    inner = json_object(unicode_trim(body))
    return (
        compute_once(responses, _direct=direct, _inner=inner)
        .withColumn("_obj", F.coalesce(F.col("_direct"), F.col("_inner")))
        .withColumn("_fenced", F.col("_direct").isNull() & F.col("_inner").isNotNull())
        .withColumn("_body", F.when(F.col("_direct").isNotNull(), trimmed).otherwise(unicode_trim(body)))
        .drop("_direct", "_inner")
    )


def parsed_responses(responses: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Classify each recorded reply: parsed, fenced, known and unknown keys, usable."""
    parsed = parse_reply(responses.filter(F.col("response").isNotNull()))
    keys = F.json_object_keys("_body")
    known = F.size(F.array_intersect(keys, F.array(*[F.lit(f) for f in fields])))
    ok = F.col("_obj").isNotNull()
    return parsed.select(
        "response_id",
        "fan_model_id",
        "chunk_index",
        "attempt",
        ok.alias("parsed"),
        (ok & F.col("_fenced")).alias("fenced"),
        F.when(ok, known).cast("int").alias("known_fields"),
        F.when(ok, F.size(keys) - known).cast("int").alias("unknown_keys"),
        F.coalesce(fields_usable("_obj", fields), F.lit(False)).alias("usable"),
    )


def chunk_outcomes(responses: DataFrame) -> DataFrame:
    """Per chunk: attempts, success, final error, first and last response time."""
    order = F.struct("attempt", "responded_at", "response_id")
    return responses.groupBy("fan_model_id", "chunk_index").agg(
        F.max("attempt").cast("int").alias("attempts"),
        (F.count("response") > 0).alias("succeeded"),
        F.max_by("error", order).alias("_last_error"),
        F.min("responded_at").alias("first_at"),
        F.max("responded_at").alias("last_at"),
    ).select(
        "fan_model_id",
        "chunk_index",
        "attempts",
        "succeeded",
        F.when(~F.col("succeeded"), F.col("_last_error")).alias("final_error"),
        "first_at",
        "last_at",
    )


def token_cost_report(responses: DataFrame) -> DataFrame:
    """Per calendar day: requests, failures, retries, tokens used and pairs touched."""
    return responses.groupBy(F.to_date("responded_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count("error").cast("bigint").alias("failed"),
        F.count_if(F.col("attempt") > 1).cast("bigint").alias("retries"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
        F.count_distinct("fan_model_id").cast("bigint").alias("pairs"),
    )


def latest_replies(responses: DataFrame) -> DataFrame:
    """Per chunk, the reply of its highest attempt that returned one."""
    return (
        responses.filter(F.col("response").isNotNull())
        .groupBy("fan_model_id", "chunk_index")
        .agg(F.max_by("response", "attempt").alias("response"))
    )


def merge_field_values(values: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Merge (fan_model_id, field, value) rows into one sentence list per key and field.

    Values that are empty or exactly the marker are skipped; the rest are
    split into sentences on '.' and ';', trimmed, de-duplicated, sorted in
    code-point order and joined with '. ', ending with '.'.
    """
    pieces = (
        values.filter((F.col("value") != "") & (F.col("value") != MARKER))
        .select("fan_model_id", "field", F.explode(F.split(F.translate("value", ";", "."), r"\.")).alias("_p"))
        .select("fan_model_id", "field", unicode_trim("_p").alias("_p"))
        .filter(F.col("_p") != "")
        .distinct()
    )
    merged = pieces.groupBy("fan_model_id", "field").agg(ordered_join("_p", ". ", ["_p"]).alias("_m"))
    return merged.withColumn("merged", F.concat("_m", F.lit(".")))


def profiles_from_responses(responses: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """One merged, validated profile per pair key with at least one usable chunk."""
    replies = parse_reply(latest_replies(responses)).filter(fields_usable("_obj", fields))
    keys = replies.select("fan_model_id").distinct()
    values = replies.select(
        "fan_model_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.coalesce(field_string("_obj", f), F.lit(MARKER)).alias("value"))
                    for f in fields
                ]
            )
        ).alias("_fv"),
    ).select("fan_model_id", "_fv.field", "_fv.value")
    merged = merge_field_values(values, fields)
    wide = merged.groupBy("fan_model_id").pivot("field", fields).agg(F.first("merged"))
    out = keys.join(wide, "fan_model_id", "left").select(
        "fan_model_id", *[F.coalesce(F.col(f), F.lit(MARKER)).alias(f) for f in fields]
    )
    valid = F.lit(True)
    for f in fields:
        valid = valid & field_acceptable(f)
    return out.withColumn("valid", valid)


def cache_validation(cache: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Every saved profile: strict JSON object?  valid?  the current save of its key?"""
    latest = F.row_number().over(
        Window.partitionBy("fan_model_id").orderBy(F.desc("cached_at"), F.desc("profile"))
    ) == 1
    return compute_once(cache, _obj=json_object("profile")).select(
        "fan_model_id",
        "cached_at",
        F.col("_obj").isNotNull().alias("parsed"),
        F.coalesce(profile_valid("_obj", fields), F.lit(False)).alias("valid"),
        latest.alias("is_latest"),
    )


def latest_cache(cache: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Per key, the latest save (ties: greatest text), with validity and its six fields."""
    w = Window.partitionBy("fan_model_id").orderBy(F.desc("cached_at"), F.desc("profile"))
    latest = cache.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return compute_once(latest, _obj=json_object("profile")).select(
        "fan_model_id",
        F.coalesce(profile_valid("_obj", fields), F.lit(False)).alias("valid"),
        *[field_string("_obj", f).alias(f) for f in fields],
    )


def transcript_keys(log: DataFrame) -> DataFrame:
    """Distinct pair-key strings of the transcripts (raw rows with pair present)."""
    return (
        log.select("fan_id", "model_name")
        .filter(F.col("fan_id").isNotNull() & F.col("model_name").isNotNull())
        .distinct()
        .select(pair_key().alias("fan_model_id"))
        .distinct()
    )


def pending_profile_pairs(keys: DataFrame, cache: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Transcript keys without a valid cached profile, with total, cached and pending counts."""
    valid = latest_cache(cache, fields).filter("valid").select("fan_model_id")
    tagged = keys.join(valid.withColumn("_cached", F.lit(True)), "fan_model_id", "left")
    counts = tagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_keys"),
        F.count("_cached").cast("bigint").alias("cached_keys"),
    ).withColumn("pending_keys", F.col("total_keys") - F.col("cached_keys"))
    return tagged.filter(F.col("_cached").isNull()).select("fan_model_id").crossJoin(F.broadcast(counts))


def profile_cache_refresh(cache: DataFrame, new_profiles: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """The whole cache after a run: valid saved profiles kept, new valid profiles added.

    ``evicted`` counts keys whose latest save was invalid.
    """
    latest = latest_cache(cache, fields)
    evicted = latest.agg(F.count_if(~F.col("valid")).cast("bigint").alias("evicted"))
    old = latest.filter("valid").select("fan_model_id", *fields, F.lit("cache").alias("source"))
    new = (
        new_profiles.filter("valid")
        .join(old.select("fan_model_id"), "fan_model_id", "left_anti")
        .select("fan_model_id", *fields, F.lit("new").alias("source"))
    )
    return old.unionByName(new).crossJoin(F.broadcast(evicted))


def profile_field_coverage(profiles: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Per field: profiles, profiles with real content, and their share."""
    values = profiles.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("_fv")
    ).select("_fv.field", "_fv.value")
    t = unicode_trim(F.col("value"))
    filled = F.col("value").isNotNull() & (t != "") & (F.lower(t) != MARKER.lower())
    counts = values.groupBy("field").agg(
        F.count(F.lit(1)).cast("bigint").alias("profiles"), F.count_if(filled).cast("bigint").alias("filled")
    )
    order = profiles.sparkSession.createDataFrame([(f, i) for i, f in enumerate(fields)], "field string, _o int")
    return (
        counts.join(F.broadcast(order), "field", "right")
        .select(
            "field",
            F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
            F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
            "_o",
        )
        .withColumn("share", F.when(F.col("profiles") > 0, F.col("filled") / F.col("profiles")))
        .orderBy("_o")
        .drop("_o")
    )

