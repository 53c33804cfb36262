"""Feed streams over many micro-batches and across a restart equal the batch answers."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlens.operators import report_sql as S
from chatlens.sources.tables import read_table
from chatlens.streaming import feed_streams as FS
from chatlens.streaming.unanswered import UNANSWERED_MESSAGE_ALERTS_SQL, UnansweredAlertsJob
from tests.helpers import assert_same, duck_rows, rows_of

JOBS = [
    (FS.FeedSessionsJob, "sessions", S.FEED_SESSIONS_STREAM_SQL),
    (FS.DailyActivePairsJob, "result", S.FEED_DAILY_ACTIVE_PAIRS_SQL),
    (FS.HourlyRevenueJob, "result", S.FEED_HOURLY_REVENUE_STREAM_SQL),
    (FS.BigPurchaseAlertsJob, "alerts", S.BIG_PURCHASE_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def arrival_files(spark, data_root):
    """The sf0.1 feed cut into arrival-ordered files, first and second half in separate folders."""
    feed = read_table(spark, os.path.join(data_root, "sf0.1"), "chat_feed")
    root = tempfile.mkdtemp(prefix="chatlens-feed-")
    ranked = feed.withColumn("_part", F.ntile(6).over(Window.orderBy("received_at", "delivery_id")))
    for part in range(1, 7):
        half = "first" if part <= 3 else "second"
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{root}/{half}/part{part}")
    return root, os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize("job_class,getter,sql", JOBS, ids=[j[1] + "-" + j[0].__name__ for j in JOBS])
def test_stream_restart_equals_batch(spark, arrival_files, job_class, getter, sql):
    root, folder = arrival_files
    state = tempfile.mkdtemp(prefix="chatlens-state-")
    # First run sees half the files, one per micro-batch; the second run resumes with the rest.
    src = tempfile.mkdtemp(prefix="chatlens-src-")
    os.symlink(f"{root}/first", f"{src}/first")
    job = job_class(spark, state)
    FS.run_stream(FS.read_feed_stream(spark, f"{src}/*/*", max_files_per_trigger=1), state, job)
    os.symlink(f"{root}/second", f"{src}/second")
    job = job_class(spark, state)
    FS.run_stream(FS.read_feed_stream(spark, f"{src}/*/*", max_files_per_trigger=1), state, job)
    got = rows_of(getattr(job, getter)())
    assert_same(got, duck_rows(sql, folder, ["chat_feed"]))


def test_unanswered_messages_alert_once_across_restarts(spark, arrival_files):
    root, folder = arrival_files
    state, src = (tempfile.mkdtemp(prefix=f"chatlens-{name}-") for name in ("state", "src"))
    known = read_table(spark, folder, "chat_log")
    for half in ("first", "second"):
        os.symlink(f"{root}/{half}", f"{src}/{half}")
        job = UnansweredAlertsJob(spark, state, known)
        FS.run_stream(FS.read_feed_stream(spark, f"{src}/*/*", max_files_per_trigger=1), state, job)
    assert_same(rows_of(job.alerts()), duck_rows(UNANSWERED_MESSAGE_ALERTS_SQL, folder, ["chat_feed", "chat_log"]))
    job(spark.read.parquet(f"{root}/second/part6"), 5)  # a batch that is delivered again changes nothing
    assert job.alerts().count() == job.alerts().select("seq").distinct().count() > 0
