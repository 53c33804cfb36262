"""A pair holding a third of all rows must not land on one task."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chatlens.operators import clean, features
from chatlens.schema import CHAT_LOG


@pytest.fixture(scope="module")
def skewed_log(spark):
    # Made-up log: one hot pair with 9,000 rows over 50 days, 18,000 rows spread over 600 other pairs.
    start = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(9_000):
        rows.append((i, "hot_fan", "big_account", start + dt.timedelta(minutes=8 * i), "hi", None,
                     Decimal("0"), 0, Decimal("0")))
    for i in range(18_000):
        rows.append((100_000 + i, f"fan{i % 600}", f"acct{i % 7}", start + dt.timedelta(minutes=37 * i % 72_000),
                     None, "hello", Decimal("5"), i % 2, Decimal(i % 2 * 5)))
    return spark.createDataFrame(rows, CHAT_LOG)


def test_hot_pair_spreads_over_partitions(spark, skewed_log):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = (
            clean.clean_rows(skewed_log)
            .groupBy(F.spark_partition_id().alias("p"))
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    total = sum(r["count"] for r in sizes)
    assert total == 27_000
    assert max(r["count"] for r in sizes) < 0.25 * total


def test_hot_pair_sessions_match_whole_history_buckets(skewed_log):
    hour = features.conversation_features(skewed_log)
    whole = features.conversation_features(skewed_log, bucket_us=400 * 86_400_000_000)
    assert sorted(map(tuple, hour.collect())) == sorted(map(tuple, whole.collect()))
