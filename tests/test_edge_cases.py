"""Hand-built logs with ties, exact boundaries, junk ids and pairs without a sale."""

import datetime as dt
from decimal import Decimal

import pytest

from chatlens.operators import clean, features, sessions, stages
from chatlens.schema import CHAT_LOG


def ts(day, h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us)


D = Decimal
# (seq, fan_id, model_name, datetime, fan_message, chatter_message, price, purchased, revenue); made up for the test.
ROWS = [
    (1, "a", "m1", ts(1, 0), "hi", "hello", D("0"), 0, D("0")),
    (2, "a", "m1", ts(1, 4), None, "offer", D("10"), 0, D("0")),
    (3, "a", "m1", ts(1, 5), "ok", None, D("20"), 1, D("20")),
    (4, "a", "m1", ts(1, 5), "thanks", None, D("0"), 0, D("0")),
    (5, "a", "m1", ts(1, 9, 0, 0, 1), "back", "hey", D("0"), 0, D("0")),
    (6, "a", "m2", ts(1, 0, 30), "yo", None, D("0"), 0, D("0")),
    (7, "b", "m1", ts(2, 0), None, "tip", D("5"), 1, D("5")),
    (8, "b", "m1", ts(2, 1), "System: renewed", None, D("0"), 0, D("0")),
    (9, "!", "m1", ts(2, 2), "x", None, D("0"), 0, D("0")),
    (10, None, "m1", ts(2, 3), "x", None, D("0"), 0, D("0")),
    (11, "c", "m1", ts(2, 4), None, None, D("0"), 0, D("0")),
    (12, "d", "m1", ts(4, 0), "late", None, D("0"), 0, D("0")),
    (12, "d", "m1", ts(4, 0), "late", None, D("0"), 0, D("0")),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, CHAT_LOG)


@pytest.mark.parametrize("bucket_us", [3_600_000_000, 60_000_000, 86_400_000_000])
def test_features(log, bucket_us):
    got = {r.conversation_id: r for r in features.conversation_features(log, bucket_us=bucket_us).collect()}
    assert sorted(got) == ["a_m1_conv_1", "a_m1_conv_2", "a_m2_conv_3", "b_m1_conv_4", "d_m1_conv_5"]
    first = got["a_m1_conv_1"]
    assert (first.total_revenue, first.num_purchases, first.message_count) == (D("20.00"), 1, 3)
    assert first.duration_hours == 5.0 and abs(first.purchase_rate - 1 / 3) < 1e-12
    assert first.days_since_last_message == 2 and first.is_active is False
    assert first.time_to_first_purchase_hours == 5.0 and first.messages_before_first_purchase == 2
    assert got["a_m1_conv_2"].first_purchase_time is None and got["a_m1_conv_2"].purchase_rate == 0.0
    tip = got["b_m1_conv_4"]
    assert tip.message_count == 0 and tip.purchase_rate is None and tip.is_active is True
    assert tip.messages_before_first_purchase == 0
    assert got["d_m1_conv_5"].days_since_last_message == 0


def test_sessions_gaps(log):
    got = {r.seq: r for r in sessions.message_sessions(log, bucket_us=60_000_000).collect()}
    assert got[2].gap_us == 4 * 3_600_000_000 and got[2].new_session is False
    assert got[4].gap_us == 0
    assert got[5].new_session is True and got[5].session_seq == 2


def test_cleaning_counts(log):
    counts = {r.rule: r.rows for r in clean.cleaning_counts(log).collect()}
    assert counts == {
        "repeated_seq": 1, "null_fan_id": 1, "junk_fan_id": 1, "null_model_name": 0, "null_datetime": 0,
        "system_message": 1, "empty_texts": 1, "kept": 8,
    }
    assert sum(counts.values()) == len(ROWS)


@pytest.mark.parametrize("bucket_us", [3_600_000_000, 60_000_000])
def test_stages(log, bucket_us):
    got = {(r.fan_model_id, r.stage): r for r in stages.stage_conversations(log, bucket_us).collect()}
    assert sorted(got) == [("a_m1", 1), ("a_m1", 2), ("a_m1", 3), ("a_m2", 1), ("b_m1", 1), ("b_m1", 3), ("d_m1", 1)]
    assert got[("a_m1", 1)].text == "hi hello offer" and got[("a_m1", 1)].end_time == ts(1, 4)
    assert got[("a_m1", 2)].text == "ok thanks" and got[("a_m1", 2)].start_time == ts(1, 4, 0, 0, 1)
    assert got[("a_m1", 3)].end_time == ts(1, 9, 0, 0, 1)
    assert got[("b_m1", 3)].text == "System: renewed" and got[("b_m1", 3)].start_time == ts(2, 0, 0, 0, 1)
    assert got[("d_m1", 1)].text == "late"


def test_empty_messages_keep_separators(spark):
    rows = [
        (1, "e", "m", ts(1, 0), "", None, D("0"), 0, D("0")),
        (2, "e", "m", ts(1, 1), " 　", " ", D("0"), 0, D("0")),
        (3, "e", "m", ts(1, 2), "end", None, D("0"), 0, D("0")),
    ]
    got = stages.stage_conversations(spark.createDataFrame(rows, CHAT_LOG)).collect()
    assert [r.text for r in got] == ["  end"]
