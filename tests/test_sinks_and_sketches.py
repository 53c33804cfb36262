"""CSV round trip with awkward text, the word-count sketch bounds, and the 2-D projection."""

import datetime as dt
import os
import re
from collections import Counter

import numpy as np
import pytest

from chatlens.operators import clean
from chatlens.plans import jobs
from chatlens.plans.exports import export_stages_csv
from chatlens.schema import STAGES
from chatlens.sources.tables import read_table

# Made-up stage texts chosen to break naive CSV handling.
AWKWARD = ["", " ", "x,y", 'say "hi"', "two\nlines", "emoji 😀 åøß", "\\back", "\r\nwin", '"', "NULL", ",", "trailing "]


def test_csv_round_trip_keeps_every_text(spark):
    rows = [("a_b", "a ", "b", i % 3 + 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, 0, 1), t)
            for i, t in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, STAGES)
    back = export_stages_csv(df)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_csv_export_of_nothing_writes_nothing(spark):
    assert export_stages_csv(spark.createDataFrame([], STAGES)).count() == 0


def test_approx_top_words_within_bounds(spark, sf001):
    log = read_table(spark, sf001, "chat_log")
    stop = {w.strip().lower() for w in read_table(spark, sf001, "stop_words").toPandas().word}
    texts = clean.chat_log_clean(log).select("fan_message").toPandas().fan_message.dropna()
    exact = Counter(w for t in texts for w in re.findall(r"[^\W\d_]+", t.lower()) if w not in stop)
    n = sum(exact.values())
    got = jobs.approx_top_words(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.approx_count - exact[r.word]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.word for r in got}
