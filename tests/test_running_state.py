"""Workload, profiles at purchases and fan trends against plain Python versions."""

import datetime as dt
from collections import defaultdict

import pytest

from chatlens.operators.clean import chat_log_clean, keep_clean_row
from chatlens.operators.fan_trend import active_fans_trend, daily_fans, fans_between
from chatlens.operators.features import session_table
from chatlens.operators.profiles import cache_validation
from chatlens.operators.saved_profiles import profile_at_purchase
from chatlens.operators.workload import chatter_workload
from chatlens.schema import CHAT_LOG, PROFILE_CACHE
from chatlens.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "chat_log")


def test_workload_equals_counting_every_instant(spark, log):
    sessions = defaultdict(list)
    for r in session_table(log).collect():
        sessions[r.model_name].append((r.conversation_start, r.conversation_end))
    want = {}
    for model, spans in sessions.items():
        hours = {start.replace(minute=0, second=0, microsecond=0) + k * HOUR for start, end in spans for k in range(int((end - start) / HOUR) + 2)}
        for hour in hours:
            inside = [(max(a, hour), b) for a, b in spans if a < hour + HOUR and b >= hour]
            if inside:
                peak = max(sum(a <= t <= b for a, b in inside) for t, _ in inside)
                want[model, hour] = len(inside), peak, sum((min(b, hour + HOUR) - a) / HOUR for a, b in inside)
    found = {(r.model_name, r.hour): (r.sessions, r.peak_sessions, pytest.approx(r.session_hours)) for r in chatter_workload(log).collect()}
    assert want == found


def _profiles(history, cache):
    """The save in force at each purchase, by looking through all saves of its key."""
    valid = {(r.fan_model_id, r.cached_at, r.profile): r.valid for r in cache_validation(cache).join(cache, ["fan_model_id", "cached_at"]).collect()}
    saves = defaultdict(list)
    for key, at, text in valid:
        saves[key].append((at, text))
    out = {}
    for r in history.where(keep_clean_row() & (history.purchased > 0)).collect():
        key = f"{r.fan_id}_{r.model_name}"
        last = max((s for s in saves[key] if s[0] <= r.datetime), default=None)
        out[r.seq] = last if last and valid[(key, *last)] else (None, None)
    return out


def test_profiles_at_purchases(spark, data_root, log):
    cache = read_table(spark, f"{data_root}/sf0.01", "profile_cache").dropDuplicates(["fan_model_id", "cached_at"])
    history = log.dropDuplicates(["seq"])
    # Some saves are moved to the middle of the history, so that purchases lie on both sides.
    cache = cache.selectExpr("fan_model_id", "profile", "cached_at - make_dt_interval(cast(pmod(hash(profile), 50) as int)) as cached_at")
    found = profile_at_purchase(history, cache.select(*PROFILE_CACHE.names))
    assert {r.seq: (r.cached_at, r.profile) for r in found.collect()} == _profiles(history, cache.dropDuplicates(["fan_model_id", "cached_at"]))


def test_ties_and_purchases_before_the_first_save(spark):
    """Made-up saves at the very time of a purchase, before and after it."""
    fields = ("demographics", "personal_details", "life_events", "personality_and_needs", "purchase_motivators", "communication_patterns")
    good = lambda text: "{" + ", ".join(f'"{f}": "{text} long enough"' for f in fields) + "}"
    day = lambda d, h=0: dt.datetime(2026, 3, d, h)
    rows = [(i, "a", "b", time, "x", "y", None, 1, None) for i, time in enumerate([day(1), day(2), day(2, 1), day(5), day(7), day(9)])]
    saves = [("a_b", good("one"), day(2)), ("a_b", good("two"), day(2)), ("a_b", "{}", day(6)), ("a_b", good("six"), day(8)), ("c_b", good("x"), day(1))]
    found = profile_at_purchase(spark.createDataFrame(rows, CHAT_LOG), spark.createDataFrame(saves, PROFILE_CACHE))
    two, six = (day(2), good("two")), (day(8), good("six"))
    assert [(r.cached_at, r.profile) for r in found.orderBy("seq").collect()] == [(None, None), two, two, two, (None, None), six]


def test_trend_is_within_its_error_and_ranges_need_no_messages(spark, log):
    wrote = defaultdict(set)
    for r in chat_log_clean(log).collect():
        wrote[r.model_name, r.datetime.date()].add(r.fan_id)
    sketches = daily_fans(log).cache()
    last = max(day for _, day in wrote)
    fans = lambda model, day, n: len(set().union(*(wrote.get((model, day - dt.timedelta(days=k)), ()) for k in range(n))))
    rows = active_fans_trend(sketches).collect()
    firsts = {model: min(d for m, d in wrote if m == model) for model, _ in wrote}
    assert {(r.model_name, r.date) for r in rows} == {(m, first + dt.timedelta(days=k)) for m, first in firsts.items() for k in range((last - first).days + 1)}
    for r in rows:
        for found, n in ((r.fans_1d, 1), (r.fans_7d, 7), (r.fans_30d, 30)):
            want = fans(r.model_name, r.date, n)
            assert abs(found - want) <= max(5, 0.05 * want)
    some = {r.model_name: r.fans for r in fans_between(sketches, last - dt.timedelta(days=12), last).collect()}
    assert all(abs(n - fans(model, last, 13)) <= 5 for model, n in some.items())
    added = daily_fans(log, since=last)
    assert {tuple(r)[:2] for r in added.collect()} == {k for k in wrote if k[1] == last}
