"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

CHAT_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("fan_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("fan_message", T.StringType()),
        T.StructField("chatter_message", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("purchased", T.IntegerType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
    ]
)

CHAT_FEED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fan_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("sent_at", T.StringType()),
        T.StructField("fan_message", T.StringType()),
        T.StructField("chatter_message", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("purchased", T.BooleanType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

PROFILE_CACHE = T.StructType(
    [
        T.StructField("fan_model_id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("cached_at", T.TimestampNTZType()),
    ]
)

LLM_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fan_model_id", T.StringType()),
        T.StructField("chunk_index", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("responded_at", T.TimestampNTZType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("prompt_tokens", T.IntegerType()),
        T.StructField("completion_tokens", T.IntegerType()),
    ]
)

PROFILE_FEATURES = T.StructType(
    [
        T.StructField("fan_model_id", T.StringType()),
        T.StructField("profile_feature1", T.DoubleType()),
        T.StructField("profile_feature2", T.DoubleType()),
    ]
)

CLUSTER_NAMES = T.StructType(
    [T.StructField("cluster_id", T.IntegerType()), T.StructField("cluster_name", T.StringType())]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

STAGES = T.StructType(
    [
        T.StructField("fan_model_id", T.StringType()),
        T.StructField("fan_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "chat_log": CHAT_LOG,
    "migrated_log": CHAT_LOG,
    "chat_feed": CHAT_FEED,
    "profile_cache": PROFILE_CACHE,
    "llm_responses": LLM_RESPONSES,
    "profile_features": PROFILE_FEATURES,
    "cluster_names": CLUSTER_NAMES,
    "stop_words": STOP_WORDS,
    "embeddings": EMBEDDINGS,
}
