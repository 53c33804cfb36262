"""Queries against DuckDB statements of the same results, at sf0.01 and on the table copy with odd rows."""

import os

import pytest

from chatlens.operators import core_sql as R
from chatlens.operators import report_sql as S
from chatlens.plans import jobs
from tests.helpers import assert_same, duck_rows, rows_of

TABLES = ["chat_log", "stop_words", "cluster_names", "profile_features", "chat_feed", "llm_responses"]

CASES = [
    ("chat_log_clean", R.CHAT_LOG_CLEAN_SQL),
    ("message_sessions", R.MESSAGE_SESSIONS_SQL),
    ("conversation_features", R.CONVERSATION_FEATURES_SQL),
    ("pair_sale_bounds", R.PAIR_SALE_BOUNDS_SQL),
    ("stage_conversations", R.STAGE_CONVERSATIONS_SQL),
    ("fan_transcripts", R.FAN_TRANSCRIPTS_SQL),
    ("transcript_preview", R.TRANSCRIPT_PREVIEW_SQL),
    ("transcript_chunks", R.TRANSCRIPT_CHUNKS_SQL),
    ("token_estimate", R.TOKEN_ESTIMATE_SQL),
    ("cleaning_counts", S.CLEANING_COUNTS_SQL),
    ("stage_metrics", S.STAGE_METRICS_SQL),
    ("session_counts", S.SESSION_COUNTS_SQL),
    ("pair_key_collisions", S.PAIR_KEY_COLLISIONS_SQL),
    ("pair_totals", S.PAIR_TOTALS_SQL),
    ("fan_totals", S.FAN_TOTALS_SQL),
    ("fan_account_distribution", S.FAN_ACCOUNT_DISTRIBUTION_SQL),
    ("model_hourly_activity", S.MODEL_HOURLY_ACTIVITY_SQL),
    ("account_overlap", S.ACCOUNT_OVERLAP_SQL),
    ("daily_revenue_rollup", S.DAILY_REVENUE_ROLLUP_SQL),
    ("rolling_revenue_7d", S.ROLLING_REVENUE_7D_SQL),
    ("revenue_cohorts", S.REVENUE_COHORTS_SQL),
    ("offer_conversion", S.OFFER_CONVERSION_SQL),
    ("purchase_triggers", S.PURCHASE_TRIGGERS_SQL),
    ("early_high_value_pairs", S.EARLY_HIGH_VALUE_PAIRS_SQL),
    ("purchase_span_days", S.PURCHASE_SPAN_DAYS_SQL),
    ("churn_labels", S.CHURN_LABELS_SQL),
    ("experiment_metrics", S.EXPERIMENT_METRICS_SQL),
    ("cluster_summary", S.CLUSTER_SUMMARY_SQL),
    ("cluster_value", S.CLUSTER_VALUE_SQL),
    ("cluster_ranking", S.CLUSTER_RANKING_SQL),
    ("cluster_top_words", S.CLUSTER_TOP_WORDS_SQL),
    ("cluster_stage_mix", S.CLUSTER_STAGE_MIX_SQL),
    ("cluster_engagement_hours", S.CLUSTER_ENGAGEMENT_HOURS_SQL),
    ("cluster_price_points", S.CLUSTER_PRICE_POINTS_SQL),
    ("stage_profile_features", S.STAGE_PROFILE_FEATURES_SQL),
    ("chunk_outcomes", S.CHUNK_OUTCOMES_SQL),
    ("token_cost_report", S.TOKEN_COST_REPORT_SQL),
    ("chat_feed_ingest", S.CHAT_FEED_INGEST_SQL),
    ("chat_log_merge", S.CHAT_LOG_MERGE_SQL),
    ("incremental_conversation_features", S.INCREMENTAL_CONVERSATION_FEATURES_SQL),
    ("feed_sessions_stream", S.FEED_SESSIONS_STREAM_SQL),
    ("feed_daily_active_pairs", S.FEED_DAILY_ACTIVE_PAIRS_SQL),
    ("feed_hourly_revenue_stream", S.FEED_HOURLY_REVENUE_STREAM_SQL),
    ("big_purchase_alerts", S.BIG_PURCHASE_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, scale, name, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = rows_of(getattr(jobs, name)(spark, folder))
    assert_same(got, duck_rows(sql, folder, TABLES))
