"""Plan checks: filters reach the scan, no Python in relational queries, no unbounded single-task windows."""

import inspect
import os
import re

import pytest

from chatlens.plans import jobs

# Jobs that run MLlib, a model, a stream or write files; their plans are not single queries.
NOT_RELATIONAL = {
    "embedding_kmeans", "elbow_curve", "pca_projection_3d", "projection_2d", "churn_prediction",
    "stage_clustering_run", "clustering_method_comparison", "stage_embeddings", "feed_sessions_stream",
    "feed_daily_active_pairs", "feed_hourly_revenue_stream", "big_purchase_alerts",
    "incremental_conversation_features", "fan_profiling_run", "profile_extraction_calls", "stages_csv_export",
}
# Windows without a partition key are allowed only over tables whose size is fixed:
# k clusters, a top-100 report, or one row per partition in the session numbering;
# the activity history orders its calendar, which has one row per day however many messages there are.
BOUNDED_GLOBAL_WINDOWS = {
    "cluster_ranking", "early_high_value_pairs", "purchase_span_days", "conversation_features", "account_activity_history",
}

RELATIONAL = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in NOT_RELATIONAL
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", RELATIONAL)
def test_plan_shape(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    unpartitioned = re.findall(r"windowspecdefinition\([a-z_]+#\d+ (?:ASC|DESC)", plan)
    assert not unpartitioned or name in BOUNDED_GLOBAL_WINDOWS


def test_cleaning_filters_are_pushed_to_the_scan(spark, sf001):
    plan = formatted(jobs.chat_log_clean(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for column in ("fan_id", "model_name", "datetime"):
        assert f"IsNotNull({column})" in pushed


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted(jobs.approx_distinct_fans(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "price" not in schema and "revenue" not in schema
