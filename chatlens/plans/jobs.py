"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function here takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet``.  Jobs that also write outputs take an
optional ``out`` folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import (
    activity,
    churn,
    clean,
    clustering,
    early_purchase,
    fan_trend,
    feed,
    features,
    history,
    profiles,
    recommend,
    reports,
    saved_profiles,
    sessions,
    stages,
    suggestions,
    transcripts,
    workload,
)
from chatlens.plans import daily_close as close
from chatlens.plans import clustering_run, exports, incremental, profile_queue, profiling
from chatlens.session import scratch_path
from chatlens.sources.tables import read_table
from chatlens.streaming import feed_streams, unanswered


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_log")


def chat_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean.chat_log_clean(_log(spark, folder))


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_counts(_log(spark, folder))


def message_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.message_sessions(_log(spark, folder))


def conversation_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.conversation_features(_log(spark, folder))


def pair_sale_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return stages.pair_sale_bounds(_log(spark, folder))


def stage_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return stages.stage_conversations(_log(spark, folder))


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return stages.stage_metrics(_log(spark, folder))


def fan_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return transcripts.fan_transcripts(_log(spark, folder))


def transcript_preview(spark: SparkSession, folder: str) -> DataFrame:
    return transcripts.transcript_preview(_log(spark, folder))


def transcript_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return transcripts.transcript_chunks(transcripts.fan_transcripts(_log(spark, folder)))


def token_estimate(spark: SparkSession, folder: str) -> DataFrame:
    tr = transcripts.fan_transcripts(_log(spark, folder))
    return transcripts.token_estimate(tr, transcripts.transcript_chunks(tr))


def chunk_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return transcripts.chunk_prompts(transcripts.transcript_chunks(transcripts.fan_transcripts(_log(spark, folder))))



def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.session_counts(_log(spark, folder))


def pair_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.pair_key_collisions(_log(spark, folder))


def pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.pair_totals(_log(spark, folder))


def fan_totals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.fan_totals(_log(spark, folder))


def fan_account_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return activity.fan_account_distribution(activity.fan_totals(_log(spark, folder)))


def model_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.model_hourly_activity(_log(spark, folder))


def account_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return activity.account_overlap(_log(spark, folder))


def daily_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_revenue_rollup(_log(spark, folder))


def rolling_revenue_7d(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_revenue_7d(_log(spark, folder))


def revenue_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.revenue_cohorts(_log(spark, folder))


def offer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return activity.offer_conversion(_log(spark, folder))


def purchase_triggers(spark: SparkSession, folder: str) -> DataFrame:
    return activity.purchase_triggers(_log(spark, folder))


def early_high_value_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return activity.early_high_value_pairs(_log(spark, folder))


def purchase_span_days(spark: SparkSession, folder: str) -> DataFrame:
    return activity.purchase_span_days(_log(spark, folder))


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    return activity.churn_labels(_log(spark, folder))


def experiment_assignment(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _log(spark, folder).filter(clean.keep_clean_row()).select("fan_id", "model_name")
    return activity.experiment_assignment(pairs)


def experiment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return activity.experiment_metrics(_log(spark, folder))


def approx_distinct_fans(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_distinct_fans(_log(spark, folder))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_session_quantiles(activity.unnumbered_sessions(_log(spark, folder)))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_top_words(_log(spark, folder), read_table(spark, folder, "stop_words"))


def _clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Stages with stand-in labels from their text length (computed without building the texts)."""
    return reports.label_stages(stages.stage_summaries(_log(spark, folder)))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_summary(_clustered(spark, folder), activity.pair_totals(_log(spark, folder)))


def cluster_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_value(_clustered(spark, folder), activity.pair_totals(_log(spark, folder)))


def cluster_ranking(spark: SparkSession, folder: str) -> DataFrame:
    value = reports.cluster_value(_clustered(spark, folder), activity.pair_totals(_log(spark, folder)))
    return reports.cluster_ranking(value, read_table(spark, folder, "cluster_names"))


def cluster_top_words(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return reports.cluster_top_words(
        reports.label_stages(stages.stage_summaries(log)),
        read_table(spark, folder, "stop_words"),
        staged_rows=stages.staged_rows(log),
    )


def cluster_stage_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_stage_mix(_clustered(spark, folder))


def cluster_engagement_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_engagement_hours(_clustered(spark, folder), activity.unnumbered_sessions(_log(spark, folder)))


def cluster_price_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_price_points(_clustered(spark, folder), stages.staged_rows(_log(spark, folder)))


def stage_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_profile_features(
        stages.stage_conversations(_log(spark, folder)), read_table(spark, folder, "profile_features")
    )


def stratified_stage_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stratified_stage_sample_from_rows(stages.staged_rows(_log(spark, folder)))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "llm_responses")


def _cache(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_cache")


def parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.parsed_responses(_responses(spark, folder))


def chunk_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.chunk_outcomes(_responses(spark, folder))


def token_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.token_cost_report(_responses(spark, folder))


def profiles_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profiles_from_responses(_responses(spark, folder))


def cache_validation(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.cache_validation(_cache(spark, folder))


def pending_profile_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.pending_profile_pairs(profiles.transcript_keys(_log(spark, folder)), _cache(spark, folder))


def profile_cache_refresh(spark: SparkSession, folder: str) -> DataFrame:
    new = profiles.profiles_from_responses(_responses(spark, folder))
    return profiles.profile_cache_refresh(_cache(spark, folder), new)


def profile_refresh_queue(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Profiles whose transcripts have changed, and missing ones; ``state`` keeps what saved ones were made from."""
    state = state or scratch_path(spark, "profile-queue")
    return profile_queue.profile_refresh_queue(spark, _log(spark, folder), _feed(spark, folder), _cache(spark, folder), state)


def profile_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_field_coverage(profile_cache_refresh(spark, folder))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_feed")


def chat_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.chat_feed_ingest(_feed(spark, folder))


def chat_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    return feed.chat_log_merge(_log(spark, folder), feed.chat_feed_ingest(_feed(spark, folder)))


def reply_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Five similar past messages with their replies for each new fan message of the feed."""
    return suggestions.reply_suggestions(_log(spark, folder), feed.chat_feed_ingest(_feed(spark, folder)))


def daily_close(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """One report row per feed day; history and sessions are kept in the folder ``state``."""
    return close.daily_close(spark, state or scratch_path(spark, "daily-close"), _log(spark, folder), _feed(spark, folder))


def incremental_conversation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build state from the history, apply the ingested feed incrementally, return current features."""
    root = scratch_path(spark, "incremental-features")
    incremental.initialize(spark, root, _log(spark, folder))
    return incremental.refresh(spark, root, feed.chat_feed_ingest(_feed(spark, folder)))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def embedding_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.embedding_kmeans(_embeddings(spark, folder))


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.elbow_curve(_embeddings(spark, folder))


def pca_projection_3d(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.pca_projection_3d(_embeddings(spark, folder))


def projection_2d(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.projection_2d(_embeddings(spark, folder))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_prediction(activity.churn_labels(_log(spark, folder)))


def chatter_workload(spark: SparkSession, folder: str) -> DataFrame:
    return workload.chatter_workload(_log(spark, folder))


def profile_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return saved_profiles.profile_at_purchase(chat_log_merge(spark, folder), _cache(spark, folder))


def active_fans_trend(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Active fans per account and date, from daily sketches that are stored in ``out``."""
    out = out or scratch_path(spark, "daily-fans")
    fan_trend.daily_fans(_log(spark, folder)).write.parquet(out)
    return fan_trend.active_fans_trend(spark.read.parquet(out))


def purchase_prediction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Purchase forecasts of the latest pairs; the models' areas and the features' shares are written under ``out``."""
    forecast = early_purchase.purchase_forecast(_log(spark, folder))
    out = out or scratch_path(spark, "purchase-prediction")
    forecast.models.write.parquet(f"{out}/models")
    forecast.importance.write.parquet(f"{out}/importance")
    return forecast.predictions


def stage_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return clustering_run.stage_embeddings(stages.stage_conversations(_log(spark, folder)))


def stage_text_encoder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage vectors by meaning, from word vectors learned on the log; both are stored under ``out``."""
    return clustering_run.encoded_stages(_log(spark, folder), out)


def stage_clustering_run(spark: SparkSession, folder: str) -> DataFrame:
    return clustering_run.stage_clustering_run(spark, _log(spark, folder), read_table(spark, folder, "profile_features"))


def clustering_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return clustering_run.comparison_from_log(spark, _log(spark, folder), read_table(spark, folder, "profile_features"))


def profile_extraction_calls(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.extraction_calls(spark, _log(spark, folder), _cache(spark, folder), scratch_path(spark, "calls"))


def fan_profiling_run(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.fan_profiling_run(spark, _log(spark, folder), _cache(spark, folder))


def stages_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stages as CSV with a header and return the rows read back."""
    return exports.export_stages_csv(stages.stage_conversations(_log(spark, folder)))


def _feed_source(folder: str) -> str:
    """The stored feed table as a stream source (a one-name glob over the folder)."""
    return f"{folder.rstrip('/')}/{{chat_feed.parquet}}"


def _stream(spark: SparkSession, folder: str, job_class, name: str):
    state = scratch_path(spark, name)
    job = job_class(spark, state)
    feed_streams.run_stream(feed_streams.read_feed_stream(spark, _feed_source(folder)), state, job)
    return job


def feed_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return the current per-session totals."""
    return _stream(spark, folder, feed_streams.FeedSessionsJob, "feed-sessions").sessions()


def feed_daily_active_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return active pairs and messages per account and day."""
    return _stream(spark, folder, feed_streams.DailyActivePairsJob, "feed-daily").result()


def feed_hourly_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed in arrival order and return hourly revenue per account, late deliveries dropped."""
    return _stream(spark, folder, feed_streams.HourlyRevenueJob, "feed-hourly").result()


def big_purchase_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return one alert per message first delivered as a purchase of 100 or more."""
    return _stream(spark, folder, feed_streams.BigPurchaseAlertsJob, "feed-alerts").alerts()


def unanswered_message_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return one alert per fan message that got no reply within half an hour."""
    state = scratch_path(spark, "unanswered-alerts")
    job = unanswered.UnansweredAlertsJob(spark, state, _log(spark, folder))
    feed_streams.run_stream(feed_streams.read_feed_stream(spark, _feed_source(folder)), state, job)
    return job.alerts()


def message_timing_model(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.message_timing_model(_log(spark, folder))


def cross_sell_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.cross_sell_recommendation(_log(spark, folder))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.reply_latency(_log(spark, folder))


def account_activity_history(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Daily pair status per account; ``as_of`` reruns the one day that it ends."""
    return history.account_activity_history(_log(spark, folder), as_of)


def churn_warning_signs(spark: SparkSession, folder: str) -> DataFrame:
    return history.churn_warning_signs(_log(spark, folder))


def session_contamination_check(spark: SparkSession, folder: str) -> DataFrame:
    return history.session_contamination_check([_log(spark, folder), read_table(spark, folder, "migrated_log")])
