"""The profile refresh queue against rebuilding every transcript as it stood when its profile was saved."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from chatlens.operators.profiles import cache_validation
from chatlens.plans.profile_queue import profile_refresh_queue, profiles_saved
from chatlens.sources.tables import read_table


def _transcripts(log, deliveries, until=None):
    """Transcripts by key string from the deliveries received by ``until``, and the turns behind each."""
    rows = {r.seq: r for r in log}
    rows |= {r.seq: r for r in deliveries if until is None or r.received_at <= until}
    turns = defaultdict(list)
    for seq in sorted(rows):
        r = rows[seq]
        if r.fan_id is not None and r.model_name is not None:
            turns[r.fan_id, r.model_name].append(f"Model: {r.chatter_message or ''}\nFan: {r.fan_message or ''}")
    keys = defaultdict(set)
    count = defaultdict(int)
    for (fan, model), texts in turns.items():
        keys[f"{fan}_{model}"].add((fan, model, "\n---\n".join(texts)))
        count[f"{fan}_{model}"] += len(texts)
    return keys, count


def test_changed_amounts_list_nothing_but_changed_texts_do(spark, data_root, tmp_path):
    """Made-up redeliveries of one message after its profile was saved."""
    folder = f"{data_root}/sf0.001"
    log, deliveries, cache = (read_table(spark, folder, n) for n in ("chat_log", "chat_feed", "profile_cache"))
    state = str(tmp_path / "state")
    deliveries = deliveries.limit(0)
    profiles_saved(spark, log, deliveries, profile_refresh_queue(spark, log, deliveries, cache, state), state)
    row = log.where("fan_id is not null and model_name is not null and fan_message is not null and datetime is not null").orderBy("seq").first()

    def again(text):
        sent = dt.datetime(2026, 5, 1)
        value = (1, sent, row.seq, row.fan_id, row.model_name, str(sent), text, row.chatter_message, 1.0, True, 9.5)
        return spark.createDataFrame([value], deliveries.schema)

    assert profile_refresh_queue(spark, log, again(row.fan_message), cache, state).isEmpty()
    changed = profile_refresh_queue(spark, log, again(row.fan_message + "!"), cache, state).select("fan_model_id", "reason")
    assert [tuple(r) for r in changed.collect()] == [(f"{row.fan_id}_{row.model_name}", "changed")]
    assert changed.where(F.col("reason") == "missing").isEmpty()
