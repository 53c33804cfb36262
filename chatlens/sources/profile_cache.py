"""Profile cache import: a JSON object mapping pair keys to profile objects.

Older profiling runs kept their cache as one JSON document,
``{"<fan_model_id>": {<six fields>}, ...}``.  This reads it into the stored
cache layout (``fan_model_id``, ``profile`` JSON text, ``cached_at``).  A
missing or unreadable document reads as an empty cache, so a run simply
starts without cached profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.schema import PROFILE_CACHE


def read_json_cache(spark: SparkSession, path: str, saved_at: dt.datetime | None = None) -> DataFrame:
    """Rows of the stored cache layout from a JSON cache document (empty when missing or corrupt)."""
    try:
        docs = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], PROFILE_CACHE)
    entries = F.from_json("value", T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE"})
    stamp = F.lit(saved_at).cast("timestamp_ntz") if saved_at else F.localtimestamp()
    return (
        docs.select(F.explode(entries).alias("fan_model_id", "profile"))
        .filter(F.col("profile").isNotNull())
        .select("fan_model_id", "profile", stamp.alias("cached_at"))
    )
