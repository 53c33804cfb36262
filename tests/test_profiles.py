"""Profile queries against plain-Python versions built on the json module."""

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from chatlens.functions.profile_json import MARKER, PROFILE_FIELDS
from chatlens.operators import profiles
from chatlens.sources.tables import read_table
from tests.helpers import assert_same, norm

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))
FENCE = re.compile(r"^```(?:json)?[ \t]*\r?\n(.*?)[ \t\r\n]*```$", re.S)


def strip(s):
    return s.strip(WS)


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def strict_object(text):
    try:
        v = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def parse(text):
    t = strip(text)
    obj = strict_object(t)
    if obj is not None:
        return obj, False
    m = FENCE.match(t)
    if m:
        obj = strict_object(strip(m.group(1)))
        if obj is not None:
            return obj, True
    return None, False


def usable(obj):
    return obj is not None and all(obj.get(f) is None or isinstance(obj.get(f), str) for f in PROFILE_FIELDS)


def acceptable(v):
    t = strip(v)
    return t == "" or t.lower() == MARKER.lower() or len(t) >= 10


def valid_saved(obj):
    return obj is not None and all(isinstance(obj.get(f), str) and acceptable(obj[f]) for f in PROFILE_FIELDS)


def merge(values):
    pieces = set()
    for v in values:
        if v and v != MARKER:
            pieces.update(p for p in (strip(x) for x in v.replace(";", ".").split(".")) if p)
    return ". ".join(sorted(pieces)) + "." if pieces else MARKER


def python_profiles(resp: pd.DataFrame):
    ok = resp[resp.response.notna()].sort_values("attempt")
    latest = ok.groupby(["fan_model_id", "chunk_index"]).tail(1)
    chunks = {}
    for r in latest.itertuples():
        obj, _ = parse(r.response)
        if usable(obj):
            chunks.setdefault(r.fan_model_id, []).append(obj)
    out = Counter()
    for key, objs in chunks.items():
        merged = [merge([o.get(f) if o.get(f) is not None else MARKER for o in objs]) for f in PROFILE_FIELDS]
        out[(key, *merged, all(acceptable(m) for m in merged))] += 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_parsed_responses(spark, folder):
    resp = read_table(spark, folder, "llm_responses")
    got = Counter(tuple(norm(x) for x in r) for r in profiles.parsed_responses(resp).collect())
    want = Counter()
    for r in resp.toPandas().itertuples():
        if r.response is None:
            continue
        obj, fenced = parse(r.response)
        known = None if obj is None else sum(f in obj for f in PROFILE_FIELDS)
        unknown = None if obj is None else len(obj) - known
        want[(r.response_id, r.fan_model_id, r.chunk_index, r.attempt, obj is not None,
              obj is not None and fenced, known, unknown, usable(obj))] += 1
    assert_same(got, want)


def test_profiles_from_responses(spark, folder):
    resp = read_table(spark, folder, "llm_responses")
    got = Counter(tuple(norm(x) for x in r) for r in profiles.profiles_from_responses(resp).collect())
    assert_same(got, python_profiles(resp.toPandas()))


def test_cache_validation_and_pending(spark, folder):
    cache = read_table(spark, folder, "profile_cache")
    pdf = cache.toPandas()
    got = Counter(tuple(norm(x) for x in r) for r in profiles.cache_validation(cache).collect())
    latest = pdf.sort_values(["cached_at", "profile"]).groupby("fan_model_id").tail(1)
    latest_ids = Counter(zip(latest.fan_model_id, latest.cached_at, latest.profile))
    want = Counter()
    for r in pdf.itertuples():
        obj = strict_object(r.profile)
        is_latest = latest_ids[(r.fan_model_id, r.cached_at, r.profile)] > 0
        if is_latest:
            latest_ids[(r.fan_model_id, r.cached_at, r.profile)] -= 1
        want[(r.fan_model_id, norm(r.cached_at.to_pydatetime()), obj is not None, valid_saved(obj), is_latest)] += 1
    assert_same(got, want)


def test_made_up_cases(spark):
    # Replies below are made up for the test.
    rows = [
        (1, "k", 0, 1, '{"demographics": "Likes tea; Plays chess.", "personal_details": "Short", "unknown": 1}',
         None, None, None),
        (2, "k", 1, 1, '```json\n{"demographics": "Likes tea", "life_events": null}\n```', None, None, None),
        (3, "k", 2, 1, '{"demographics": "Rated 3.5 stars"}', None, None, None),
        (4, "k", 3, 1, "{'demographics': 'single quotes'}", None, None, None),
        (5, "k", 4, 1, '{"demographics": 5}', None, None, None),
        (6, "q", 0, 1, None, "timeout", None, None),
    ]
    schema = ("response_id bigint, fan_model_id string, chunk_index int, attempt int, response string, "
              "error string, prompt_tokens int, completion_tokens int")
    df = spark.createDataFrame(rows, schema)
    out = {r.fan_model_id: r for r in profiles.profiles_from_responses(df).collect()}
    assert set(out) == {"k"}
    assert out["k"].demographics == "5 stars. Likes tea. Plays chess. Rated 3."
    assert out["k"].life_events == MARKER
    assert out["k"].personal_details == "Short."
    assert out["k"].valid is False


def python_latest_cache(cache: pd.DataFrame):
    """Per key: (valid, parsed object) of the latest save (ties: greatest profile text)."""
    latest = cache.sort_values(["cached_at", "profile"]).groupby("fan_model_id").tail(1)
    out = {}
    for r in latest.itertuples():
        obj = strict_object(r.profile)
        out[r.fan_model_id] = (valid_saved(obj), obj)
    return out


def test_pending_refresh_and_coverage(spark, folder):
    from chatlens.operators.transcripts import fan_transcripts

    log = read_table(spark, folder, "chat_log")
    cache = read_table(spark, folder, "profile_cache")
    resp = read_table(spark, folder, "llm_responses")
    latest = python_latest_cache(cache.toPandas())

    keys = {r.fan_model_id for r in fan_transcripts(log).select("fan_model_id").distinct().collect()}
    cached = {k for k in keys if latest.get(k, (False,))[0]}
    pending = {r.fan_model_id: r for r in profiles.pending_profile_pairs(profiles.transcript_keys(log), cache).collect()}
    assert set(pending) == keys - cached
    for r in pending.values():
        assert (r.total_keys, r.cached_keys, r.pending_keys) == (len(keys), len(cached), len(keys - cached))

    new = {row[0]: row for row in python_profiles(resp.toPandas()) if row[-1]}
    want = Counter()
    evicted = sum(1 for v, _ in latest.values() if not v)
    for k, (ok, obj) in latest.items():
        if ok:
            want[(k, *[obj[f] for f in PROFILE_FIELDS], "cache", evicted)] += 1
    for k, row in new.items():
        if not latest.get(k, (False,))[0]:
            want[(k, *row[1:7], "new", evicted)] += 1
    refreshed = profiles.profile_cache_refresh(cache, profiles.profiles_from_responses(resp))
    assert_same(Counter(tuple(norm(x) for x in r) for r in refreshed.collect()), want)

    coverage = {r.field: (r.profiles, r.filled) for r in profiles.profile_field_coverage(refreshed).collect()}
    rows = list(want.elements())
    for i, f in enumerate(PROFILE_FIELDS):
        filled = sum(1 for r in rows if strip(r[1 + i]) not in ("",) and strip(r[1 + i]).lower() != MARKER.lower())
        assert coverage[f] == (len(rows), filled)
