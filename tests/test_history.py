"""History reports against DuckDB statements of the same results."""

import os
from datetime import datetime, timedelta

import pytest

from chatlens.operators import history_sql as H
from chatlens.plans import jobs
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("account_activity_history", H.ACCOUNT_ACTIVITY_HISTORY_SQL),
    ("churn_warning_signs", H.CHURN_WARNING_SIGNS_SQL),
    ("session_contamination_check", H.SESSION_CONTAMINATION_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, scale, name, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = rows_of(getattr(jobs, name)(spark, folder))
    assert got
    assert_same(got, duck_rows(sql, folder, ["chat_log", "migrated_log"]))


def test_one_past_day_equals_its_part_of_the_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    history = jobs.account_activity_history(spark, folder).collect()
    day = sorted({r.date for r in history})[5]
    as_of = datetime(day.year, day.month, day.day) + timedelta(days=1)
    alone = jobs.account_activity_history(spark, folder, as_of=as_of).collect()
    assert alone and sorted(alone) == sorted(r for r in history if r.date == day)
    with pytest.raises(ValueError):
        jobs.account_activity_history(spark, folder, as_of=as_of + timedelta(hours=1))
