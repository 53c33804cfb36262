"""Checks for queries whose exact output is open: structure, ranges and internal consistency."""

import math
import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators import clean, recommend, transcripts
from chatlens.operators.transcripts import DEFAULT_INSTRUCTION, DEFAULT_PREFIX
from chatlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def log(spark, small):
    return read_table(spark, small, "chat_log")


def test_chunk_prompts_shape(log):
    chunks = transcripts.transcript_chunks(transcripts.fan_transcripts(log))
    rows = transcripts.chunk_prompts(chunks).collect()
    assert rows and len(rows) == chunks.count()
    for r in rows:
        assert [m.role for m in r.messages] == ["system", "user"]
        assert r.messages[0].content == DEFAULT_INSTRUCTION
        assert r.messages[1].content.startswith(DEFAULT_PREFIX)
        assert r.prompt_tokens == int(len(DEFAULT_INSTRUCTION) / 3.3) + int(len(r.messages[1].content) / 3.3)


def test_timing_model(log):
    model = recommend.message_timing_model(log).toPandas()
    assert ((model.reply_rate >= 0) & (model.reply_rate <= 1)).all()
    assert ((model.smoothed_rate >= 0) & (model.smoothed_rate <= 1)).all()
    assert (model.groupby("fan_id").best_hour.sum() == 1).all()
    sends = clean.chat_log_clean(log).filter(F.col("chatter_message").isNotNull()).count()
    assert model.sends.sum() == sends


def test_cross_sell_recommends_only_new_accounts(log):
    recs = recommend.cross_sell_recommendation(log).toPandas()
    used = set(map(tuple, clean.chat_log_clean(log).select("fan_id", "model_name").distinct().toPandas().values))
    assert all((r.fan_id, r.recommended_account) not in used for r in recs.itertuples())
    assert recs.groupby("fan_id")["rank"].max().max() <= 3
    assert ((recs.confidence > 0) & (recs.confidence <= 1)).all()
