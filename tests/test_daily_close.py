"""The daily close against rebuilding the whole history as of each day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.operators.features import conversation_features
from chatlens.plans import daily_close as close
from chatlens.sources import versions
from chatlens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [read_table(spark, f"{data_root}/sf0.001", name) for name in ("chat_log", "chat_feed")]


@pytest.fixture(scope="module")
def closed(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("close") / "state")
    return root, {r.close_date: r for r in close.daily_close(spark, root, *tables, buckets=5).collect()}


def test_stopped_runs_go_on_and_past_days_can_be_repeated(spark, tables, closed, tmp_path):
    log, deliveries = tables
    root, reports = closed
    first = sorted(reports)[:3]
    known = versions.committed(spark, root).count()
    again = close.close_day(spark, root, deliveries, first[1], keep=False).collect()
    assert again == [reports[first[1]]]
    assert versions.committed(spark, root).count() == known

    other = str(tmp_path / "state")
    some = deliveries.where(F.to_date("received_at") <= F.lit(first[2]))
    close.begin_books(spark, other, log, buckets=3)
    close.close_day(spark, other, some, first[0])
    close.close_day(spark, other, some, first[1], keep=False)  # stopped before its commit
    assert close.daily_close(spark, other, log, some).collect() == [reports[day] for day in first]
    done = versions.committed(spark, other).count()
    assert close.daily_close(spark, other, log, some).count() == 3
    assert versions.committed(spark, other).count() == done


def test_buckets_without_changes_are_not_written(spark, tables, tmp_path):
    """One made-up delivery touches the bucket of its pair only; without deliveries there is no report."""
    log, deliveries = tables
    root = str(tmp_path / "state")
    assert close.daily_close(spark, root, log, deliveries.limit(0), buckets=8).collect() == []
    day = dt.datetime(2026, 5, 2, 10)
    row = spark.createDataFrame([(1, day, 10**15, "new fan", "lune", str(day), "hi", None, 0.0, False, 0.0)], deliveries.schema)
    report = close.daily_close(spark, root, log, row).collect()
    assert [(r.new_messages, r.changed_messages) for r in report] == [(1, 0)]
    manifest = close._manifest(spark, versions.latest(spark, root)[1])
    last = versions.latest(spark, root)[1]
    assert sorted(table for (table, _), folder in manifest.items() if folder == last) == ["history", "sessions"]


def test_a_day_adds_only_its_own_messages_to_the_history(spark, tables, closed):
    """Files of the history from before a day are still in use after it, and no message is written again unchanged."""
    root, reports = closed
    version, folder = versions.latest(spark, root)
    stored = spark.read.parquet(f"{folder}/history").count()
    last = reports[max(reports)]
    assert stored == last.new_messages + last.changed_messages
    assert any(day == 0 for (table, (_, day)) in close._manifest(spark, folder) if table == "history")
