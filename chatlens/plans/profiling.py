"""The whole profiling job: transcripts to validated, cached profiles.

Steps: build transcripts, find pair keys without a valid cached profile,
chunk and wrap their transcripts, call the model once per chunk (with
retries), write the raw attempts, parse and merge them, upsert the cache
into a new snapshot and write the profile table with the key first.
A second run over the same input finds nothing pending and calls nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.profile_json import PROFILE_FIELDS
from chatlens.operators import profiles, transcripts
from chatlens.operators.extraction import offline_marker_model, call_model
from chatlens.session import scratch_path
from chatlens.sources.sinks import write_csv


def pending_prompts(log: DataFrame, cache: DataFrame, instruction: str | None = None, prefix: str | None = None) -> DataFrame:
    """Prompts for every kept chunk of transcripts that still need a profile."""
    tr = transcripts.fan_transcripts(log)
    pending = profiles.pending_profile_pairs(profiles.transcript_keys(log), cache).select("fan_model_id")
    chunks = transcripts.transcript_chunks(tr.join(pending, "fan_model_id", "left_semi"))
    kwargs = {}
    if instruction is not None:
        kwargs["instruction"] = instruction
    if prefix is not None:
        kwargs["prefix"] = prefix
    return transcripts.chunk_prompts(chunks, **kwargs)


def extraction_calls(spark: SparkSession, log: DataFrame, cache: DataFrame, out: str, make_model=offline_marker_model,
                     **call_options) -> DataFrame:
    """Call the model for every pending chunk; attempts are written to ``out`` once and read back."""
    prompts = pending_prompts(log, cache)
    # Two pairs can share a key string; their chunks are numbered on, so that no reply replaces another.
    place = F.row_number().over(Window.partitionBy("fan_model_id").orderBy("fan_id", "model_name", "chunk_index"))
    numbered = prompts.withColumn("chunk_index", (place - 1).cast("int"))
    call_model(numbered, make_model, **call_options).write.parquet(out)
    return spark.read.parquet(out)


def cache_snapshot(refreshed: DataFrame) -> DataFrame:
    """The refreshed cache in stored form: key, profile JSON text, save time."""
    profile = F.to_json(F.struct(*[F.col(f) for f in PROFILE_FIELDS]))
    return refreshed.select("fan_model_id", profile.alias("profile"), F.localtimestamp().alias("cached_at"))


def fan_profiling_run(
    spark: SparkSession, log: DataFrame, cache: DataFrame, out: str | None = None, make_model=offline_marker_model,
    **call_options,
) -> DataFrame:
    """Run the whole job; returns the refreshed profiles (the cache after the run)."""
    out = out or scratch_path(spark, "profiling-run")
    replies = extraction_calls(spark, log, cache, f"{out}/responses", make_model, **call_options)
    new = profiles.profiles_from_responses(replies)
    refreshed = profiles.profile_cache_refresh(cache, new)
    refreshed.write.parquet(f"{out}/refreshed")
    refreshed = spark.read.parquet(f"{out}/refreshed")
    cache_snapshot(refreshed).write.parquet(f"{out}/profile_cache")
    write_csv(refreshed.select("fan_model_id", *PROFILE_FIELDS), f"{out}/fan_profiles")
    return refreshed
