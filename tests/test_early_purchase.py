"""The purchase forecast: its split, its labels and what it may know."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chatlens.operators import early_purchase as early
from chatlens.operators.clean import chat_log_clean
from chatlens.schema import CHAT_LOG
from chatlens.sources.tables import read_table

BEGIN = dt.datetime(2026, 3, 2)


def _chats(pairs):
    """Made-up chats: fans who ask questions mostly buy later."""
    draw = random.Random(8)
    rows = []
    for p in range(pairs):
        keen = p % 2
        begin = BEGIN + dt.timedelta(hours=p)
        buys = draw.random() < (0.9 if keen else 0.1)
        for k in range(26):
            bought = int(buys and k == 23)
            time = begin + dt.timedelta(minutes=k)
            rows.append((1000 * p + k, f"fan{p}", "lune", time, "hi there?" if keen else "hi there", "hello", None, bought, Decimal(10 * bought)))
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(_chats(300), CHAT_LOG)


def test_forecast_finds_the_buyers(spark, log):
    forecast = early.purchase_forecast(log)
    rows = forecast.predictions.collect()
    assert len(rows) == 60 and {int(r.fan_id[3:]) for r in rows} == set(range(240, 300))
    scored = forecast.predictions.select(F.col("purchased_later").cast("double").alias("label"), F.col("purchase_probability").alias("score"))
    assert early.area_under_roc(scored) > 0.8
    assert forecast.models.count() == 3
    lost = {r.feature: r.area_lost for r in forecast.importance.collect()}
    assert max(lost, key=lost.get) == "questions" and lost["questions"] > 0.2


def test_later_purchases_change_no_forecast(spark, log):
    """Purchases after the first forecast are moved to other fans."""
    first = BEGIN + dt.timedelta(hours=240, minutes=19)
    late = F.col("datetime") > F.lit(first).cast("timestamp_ntz")
    later_row = F.col("seq") % 1000 >= 20
    changed = log.withColumn("purchased", F.when(late & later_row, (F.xxhash64("seq") % 2 == 0).cast("int")).otherwise(F.col("purchased")))
    assert changed.exceptAll(log).count() > 0
    before, after = ({r.fan_id: r.purchase_probability for r in early.purchase_forecast(x).predictions.collect()} for x in (log, changed))
    assert after == pytest.approx(before)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_split_and_outcomes(spark, data_root, folder):
    log = read_table(spark, f"{data_root}/{folder}", "chat_log")
    pairs = {}
    for r in sorted(chat_log_clean(log).collect(), key=lambda r: (r.datetime, r.seq)):
        pairs.setdefault((r.fan_id, r.model_name), []).append(r)
    known = sorted((rows[19].datetime, *pair) for pair, rows in pairs.items() if len(rows) > 20)
    want = {(fan, model, time, any(r.purchased > 0 for r in pairs[fan, model][20:])) for time, fan, model in known[len(known) - len(known) // 5 :]}
    found = early.purchase_forecast(log).predictions.collect()
    assert {(r.fan_id, r.model_name, r.decision_time, r.purchased_later) for r in found} == want
    assert len(found) == len(want) and all(0 <= r.purchase_probability <= 1 for r in found)


def test_without_messages(spark):
    assert early.purchase_forecast(spark.createDataFrame([], CHAT_LOG)).predictions.collect() == []
