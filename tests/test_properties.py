"""Properties: invariance to partitioning and bucket width, laws, error bounds and ML checks."""

import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.operators import activity, clean, features, stages, transcripts
from chatlens.operators.extraction import call_model
from chatlens.plans import jobs
from chatlens.sources.tables import read_table
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_table(spark, sf001, "chat_log")


def test_results_do_not_depend_on_partitioning_or_buckets(log):
    base = rows_of(features.conversation_features(log))
    assert rows_of(features.conversation_features(log.repartition(13), bucket_us=300_000_000)) == base
    assert rows_of(stages.stage_conversations(log.repartition(5), bucket_us=86_400_000_000)) == rows_of(
        stages.stage_conversations(log)
    )


def test_sessions_conserve_revenue_and_never_mix_accounts(log):
    rows = clean.chat_log_clean(log).agg(F.sum(F.coalesce("revenue", F.lit(0)))).first()[0]
    feats = features.conversation_features(log)
    assert feats.agg(F.sum("total_revenue")).first()[0] == rows
    ids = feats.select(F.regexp_extract("conversation_id", r"_conv_(\d+)$", 1).cast("int").alias("n"))
    n = feats.count()
    assert sorted(r.n for r in ids.collect()) == list(range(1, n + 1))


def test_stages_partition_rows(log):
    staged = stages.staged_rows(log)
    assert staged.count() == staged.select("seq").distinct().count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=40_000).filter(lambda n: not 11_900 <= n <= 11_960), min_size=1, max_size=4))
def test_chunks_concatenate_to_transcript(spark, lengths):
    alphabet = "abcdefghijklmnopqrstuvwxyzå😀\n "
    texts = ["".join(alphabet[(i * 7 + j) % len(alphabet)] for j in range(n)) for i, n in enumerate(lengths)]
    tr = spark.createDataFrame(
        [(f"k{i}", f"f{i}", "m", 1, t) for i, t in enumerate(texts)],
        "fan_model_id string, fan_id string, model_name string, n_turns bigint, full_conversation string",
    )
    # Lengths near the one-chunk limit are skipped: the size rule drops those whole.
    chunks = transcripts.transcript_chunks(tr).collect()
    by_key = {}
    for c in sorted(chunks, key=lambda r: (r.fan_model_id, r.chunk_index)):
        by_key.setdefault(c.fan_model_id, []).append(c.chunk)
    for i, t in enumerate(texts):
        assert "".join(by_key.get(f"k{i}", [])) == t


def test_chunk_sizes(spark):
    tr = spark.createDataFrame(
        [("a", "a", "m", 1, "x" * 11_000), ("b", "b", "m", 1, "y" * 25_000), ("c", "c", "m", 1, " \t\n")],
        "fan_model_id string, fan_id string, model_name string, n_turns bigint, full_conversation string",
    )
    got = {(r.fan_model_id, r.chunk_index): r.chars for r in transcripts.transcript_chunks(tr).collect()}
    assert got == {("a", 0): 11_000, ("b", 0): 10_857, ("b", 1): 10_857, ("b", 2): 3_286}


def test_experiment_assignment_is_stable_and_balanced(log):
    pairs = clean.clean_rows(log).select("fan_id", "model_name")
    a = {(r.fan_id, r.model_name): r.arm for r in activity.experiment_assignment(pairs).collect()}
    b = {(r.fan_id, r.model_name): r.arm for r in activity.experiment_assignment(pairs.repartition(7)).collect()}
    assert a == b
    subset = {(r.fan_id, r.model_name): r.arm for r in activity.experiment_assignment(pairs.limit(20)).collect()}
    assert all(a[k] == v for k, v in subset.items())
    n, nb = len(a), sum(v == "B" for v in a.values())
    assert abs(nb - n / 2) <= 3 * math.sqrt(n) / 2 + 1


def test_approximate_reports_within_bounds(spark, sf001, log):
    exact = {r.model_name: r.n for r in clean.clean_rows(log).groupBy("model_name").agg(F.count_distinct("fan_id").alias("n")).collect()}
    for r in jobs.approx_distinct_fans(spark, sf001).collect():
        e = exact[r.model_name]
        assert abs(r.approx_fans - e) <= (5 if e < 100 else 0.05 * e)
    sess = activity.unnumbered_sessions(log).select("model_name", "duration_hours").toPandas()
    for r in jobs.approx_session_quantiles(spark, sf001).collect():
        vals = sess[sess.model_name == r.model_name].duration_hours.values
        n = len(vals)
        assert (vals < r.duration_hours).sum() <= (r.q + 0.01) * n
        assert (vals <= r.duration_hours).sum() >= (r.q - 0.01) * n


def test_churn_prediction_beats_baseline(spark, sf001):
    p = jobs.churn_prediction(spark, sf001).toPandas()
    acc = (p.predicted == p.churned).mean()
    assert acc >= 0.70 and acc >= max(p.churned.mean(), 1 - p.churned.mean())


def test_model_calls_retry_and_record_errors(spark):
    prompts = spark.createDataFrame(
        [("k", 0, [("system", "s"), ("user", "u")]), ("q", 0, [("system", "s"), ("user", "bad")])],
        "fan_model_id string, chunk_index int, messages array<struct<role:string,content:string>>",
    )

    def make_model():
        calls = {}

        def model(messages):
            key = messages[1]["content"]
            calls[key] = calls.get(key, 0) + 1
            if key == "bad" or calls[key] < 2:
                raise TimeoutError("made-up timeout for the test")
            return {"text": "{}", "prompt_tokens": 1, "completion_tokens": 1}

        return model

    rows = call_model(prompts.coalesce(1), make_model, max_attempts=3, sleep=lambda s: None).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.fan_model_id, []).append(r)
    assert [r.attempt for r in sorted(by_key["k"], key=lambda r: r.attempt)] == [1, 2]
    assert sorted(by_key["k"], key=lambda r: r.attempt)[-1].response == "{}"
    assert len(by_key["q"]) == 3 and all(r.error and r.response is None for r in by_key["q"])


def test_profiling_rerun_makes_no_calls(spark, data_root):
    from chatlens.plans import profiling
    from chatlens.session import scratch_path

    folder = os.path.join(data_root, "sf0.001")
    log = read_table(spark, folder, "chat_log")
    out = scratch_path(spark, "test-profiling")
    profiling.fan_profiling_run(spark, log, read_table(spark, folder, "profile_cache"), out)
    cache = spark.read.parquet(f"{out}/profile_cache")
    assert profiling.pending_prompts(log, cache).count() == 0


def test_json_cache_import(spark, tmp_path):
    from chatlens.operators import profiles
    from chatlens.sources.profile_cache import read_json_cache

    # A made-up cache document for the test.
    good = tmp_path / "cache.json"
    good.write_text('{"a_m": {"demographics": "Not mentioned", "personal_details": "Plays chess online",'
                    ' "life_events": "", "personality_and_needs": "Not mentioned", "purchase_motivators":'
                    ' "Not mentioned", "communication_patterns": "Short"}, "b_m": {"demographics": 3}}')
    rows = read_json_cache(spark, str(good))
    valid = {r.fan_model_id: r.valid for r in profiles.cache_validation(rows).collect()}
    assert valid == {"a_m": False, "b_m": False}
    assert read_json_cache(spark, str(tmp_path / "missing.json")).count() == 0
    broken = tmp_path / "broken.json"
    broken.write_text('{"a_m": {"demographics": ')
    assert read_json_cache(spark, str(broken)).count() == 0


def test_reply_latency_counts(spark, sf001, log):
    from chatlens.operators import recommend

    got = recommend.reply_latency(log).toPandas()
    c = clean.chat_log_clean(log).toPandas().sort_values(["fan_id", "model_name", "datetime", "seq"])
    sends = c[c.chatter_message.notna()]
    assert got.chatter_messages.sum() == len(sends)
    replied = 0
    for _, g in c.groupby(["fan_id", "model_name"]):
        fan = g.fan_message.notna().tolist()
        for i, has_reply in enumerate(g.chatter_message.notna().tolist()):
            replied += has_reply and any(fan[i + 1:])
    assert got.replied.sum() == replied
    assert (got.median_reply_minutes.dropna() >= 0).all()


def test_bucket_width_from_session_setting(spark, log):
    base = rows_of(features.conversation_features(log))
    spark.conf.set("chatlens.bucket.minutes", "7")
    try:
        assert rows_of(features.conversation_features(log)) == base
    finally:
        spark.conf.unset("chatlens.bucket.minutes")
