"""Results that small, unusual inputs once got wrong.  All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from chatlens.functions.profile_json import json_object
from chatlens.operators.recommend import cross_sell_recommendation
from chatlens.schema import CHAT_LOG
from chatlens.streaming.feed_streams import (
    DailyActivePairsJob,
    FeedSessionsJob,
    hourly_totals,
)


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"a":"b"}', True),
        (' {"a":{"b":[1,2]}} ', True),
        ('{"a":"b"} I hope this helps', False),
        ('{"a":"b"},{"a":"c"}', False),
        ('{"a":"b"},"c":1', False),
        ('["a"]', False),
        ("", False),
    ],
)
def test_only_whole_json_objects_are_accepted(spark, text, valid):
    row = spark.createDataFrame([(text,)], "text string").select(json_object("text").isNotNull()).first()
    assert row[0] is valid


def test_hours_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sent = dt.datetime(2024, 3, 10, 2, 30, 5, 7)
        rows = spark.createDataFrame([("m", sent, 1.0, True)], "model_name string, _sent timestamp_ntz, revenue double, purchased boolean")
        assert hourly_totals(rows).first().hour == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _delivery(number, seq, fan="ann", account="lune", sent="2024-03-01T10:00:00"):
    return (number, dt.datetime(2024, 3, 9, 0, 0, number), seq, fan, account, sent, "hi", None, None, False, 0.0)


CORRECTED = [
    [_delivery(1, 1), _delivery(2, 2), _delivery(3, 3), _delivery(4, 4), _delivery(5, 4, fan="bob")],
    [_delivery(7, 1, fan="eve"), _delivery(8, 2, sent="2024-03-02T10:00:00"), _delivery(9, 3, account=None)],
    # An older delivery of a moved message comes last, and the first group gets a new message.
    [_delivery(6, 1), _delivery(10, 5, sent="2024-03-01T10:05:00"), _delivery(11, 4, fan=None)],
]


def test_recommendations_equal_all_candidates(spark):
    draw = np.random.default_rng(3)
    fans = {f"fan{i}": sorted(draw.choice(12, draw.integers(1, 7), replace=False).tolist()) for i in range(40)}
    gain = {account: float(draw.integers(-1, 4)) for account in range(12)}
    rows = [
        (seq, fan, f"acc{account:02}", dt.datetime(2024, 3, 1, 0, seq % 60), "hi", None, None, 0, Decimal(gain[account]))
        for seq, (fan, account) in enumerate((f, a) for f, own in fans.items() for a in own)
    ]
    log = spark.createDataFrame(rows, CHAT_LOG)
    holders = {a: {f for f, own in fans.items() if a in own} for a in range(12)}
    want = []
    for fan, own in fans.items():
        best = {b: max(len(holders[a] & holders[b]) / len(holders[a]) for a in own) for b in range(12) if b not in own}
        ranked = sorted((-c * gain[b], f"acc{b:02}", c) for b, c in best.items() if c > 0)[:3]
        want += [(fan, name, i + 1, c, -score) for i, (score, name, c) in enumerate(ranked)]
    got = sorted(map(tuple, cross_sell_recommendation(log).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in sorted(want)])
