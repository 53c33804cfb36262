"""Batch profile extraction with a caller-supplied chat model.

Prompts are sent from inside executors by ``mapInPandas``; each Python
worker builds its model client once with ``make_model``.  Every attempt is
recorded (reply or error, token counts, time), a failed chunk is retried up
to ``max_attempts`` times with capped, jittered exponential backoff, and the
recorded attempts have the same layout as the stored reply table, so
parsing code reads both alike.

Model calls have side effects and Spark may re-run a task, so callers write
the returned attempts once (see :mod:`chatlens.plans.profiling`) and parse
from that table, never from this lazy result twice.  The number of
partitions bounds how many requests are in flight at once.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.profile_json import MARKER, PROFILE_FIELDS

# Functions of this module run inside Python workers; shipping them by value
# means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = (
    "response_id bigint, fan_model_id string, chunk_index int, attempt int, responded_at timestamp_ntz, "
    "response string, error string, prompt_tokens int, completion_tokens int"
)

# A model maps the chat messages of one request to a reply dict with
# "text" and, optionally, "prompt_tokens" and "completion_tokens".
Model = Callable[[list[dict]], dict]


def offline_marker_model() -> Model:
    """A model that calls nothing and answers every field with the marker.

    It makes runs reproducible without network access and exercises the
    data flow only; it says nothing about extraction quality.
    """
    reply = json.dumps({f: MARKER for f in PROFILE_FIELDS})

    def answer(messages: list[dict]) -> dict:
        chars = sum(len(m["content"]) for m in messages)
        return {"text": reply, "prompt_tokens": int(chars / 3.3), "completion_tokens": int(len(reply) / 3.3)}

    return answer


def backoff_seconds(attempt: int, low: float = 2.0, high: float = 60.0, rng: random.Random | None = None) -> float:
    """Random exponential wait before retry ``attempt + 1``: uniform in [low, min(high, low * 2**attempt)]."""
    rng = rng or random
    return rng.uniform(low, min(high, low * (2**attempt)))


def _attempts(make_model: Callable[[], Model], max_attempts: int, low: float, high: float, sleep) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        rng = random.Random()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                messages = [{"role": m["role"], "content": m["content"]} for m in row.messages]
                for attempt in range(1, max_attempts + 1):
                    try:
                        reply = model(messages)
                        text, error = reply.get("text"), None
                        if text is None:
                            raise ValueError("empty reply")
                    except Exception as exc:
                        reply, text, error = {}, None, f"{type(exc).__name__}: {exc}"
                    out.append(
                        {
                            "fan_model_id": row.fan_model_id,
                            "chunk_index": int(row.chunk_index),
                            "attempt": attempt,
                            "responded_at": dt.datetime.now(),
                            "response": text,
                            "error": error,
                            "prompt_tokens": reply.get("prompt_tokens"),
                            "completion_tokens": reply.get("completion_tokens"),
                        }
                    )
                    if error is None:
                        break
                    if attempt < max_attempts:
                        sleep(backoff_seconds(attempt, low, high, rng))
            frame = pd.DataFrame(
                out,
                columns=["fan_model_id", "chunk_index", "attempt", "responded_at", "response", "error",
                         "prompt_tokens", "completion_tokens"],
            )
            frame["prompt_tokens"] = frame["prompt_tokens"].astype("Int32")
            frame["completion_tokens"] = frame["completion_tokens"].astype("Int32")
            yield frame

    return run


def call_model(
    prompts: DataFrame,
    make_model: Callable[[], Model] = offline_marker_model,
    max_attempts: int = 3,
    backoff_low: float = 2.0,
    backoff_high: float = 60.0,
    concurrency: int | None = None,
    sleep=time.sleep,
) -> DataFrame:
    """One row per request attempt for every prompt (``fan_model_id``, ``chunk_index``, ``messages``)."""
    frame = prompts.select("fan_model_id", "chunk_index", "messages")
    if concurrency:
        frame = frame.repartition(concurrency, "fan_model_id", "chunk_index")
    schema = (
        "fan_model_id string, chunk_index int, attempt int, responded_at timestamp_ntz, response string, "
        "error string, prompt_tokens int, completion_tokens int"
    )
    attempts = frame.mapInPandas(_attempts(make_model, max_attempts, backoff_low, backoff_high, sleep), schema)
    rid = F.xxhash64("fan_model_id", "chunk_index", "attempt", "responded_at")
    return attempts.select(rid.alias("response_id"), "*")
