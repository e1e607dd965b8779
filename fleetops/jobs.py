"""The runnable jobs of the library by name, for the command line and schedulers.

Every job is a function ``job(spark, tables_folder, **options)`` returning a
DataFrame (jobs that also write tables or run streams return what they wrote).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetops.plans import (
    documents, forecast, incidents, logs, metric_documents, metric_features, metric_models, notes, ratings,
    readings, reviews, roster,
)
from fleetops.streaming import documents as stream_documents
from fleetops.streaming import lines as stream_lines
from fleetops.streaming import readings as stream_readings
from fleetops.streaming import records as stream_records

Job = Callable[..., DataFrame]

_MODULES = [
    forecast, readings, roster, metric_features, metric_models, notes, documents, logs, ratings, reviews,
    incidents, metric_documents, stream_records, stream_lines, stream_readings, stream_documents,
]

# Public functions of the job modules that take (spark, tables folder) and are jobs.
JOB_NAMES = [
    # disk capacity forecasting
    "disk_exhaustion_forecast", "disk_trend_fit", "disk_trend_quality", "disk_trend_residuals",
    "single_disk_forecast", "disk_space_at_offset", "fleet_capacity_report", "disks_at_risk_top",
    "daily_disk_summary", "exhaustion_time_text", "reading_points", "shift_reading_days",
    "collect_disk_series", "latest_free_space", "late_readings_report", "host_exhaustion_summary",
    "forecast_backtest", "forecast_accuracy_by_datacenter", "disk_fill_rate_change", "host_load_by_disk_state",
    "disk_space_headroom_days",
    # disk history as a table
    "host_disk_points", "host_disk_points_global_view", "disk_history_lookup", "sorted_host_readings",
    "host_readings_preview", "host_reading_count", "readings_schema", "readings_per_host_file_sql",
    "readings_to_documents", "readings_parquet_export", "evolving_readings_merge", "readings_ingest",
    "readings_upsert", "approx_distinct_disks", "approx_free_space_percentiles", "inventory_drift",
    # roster and inventory
    "adult_operators", "teen_operators", "operators_by_age", "operator_name_labels",
    "operator_age_next_year", "distinct_operators", "conform_operators",
    # host metric features and models
    "metric_feature_table", "sparse_metric_vectors", "bucketize_net", "impute_metrics", "binarize_iowait",
    "index_os", "restore_os", "one_hot_os", "categorical_slots", "standardize_metrics",
    "normalize_metrics", "pca_metrics", "keyed_split", "kmeans_assign", "kmeans_summary",
    "incident_tree_classifier", "latency_tree_regressor", "latency_forest_regressor", "describe_trees",
    "latency_linear_fit", "latency_ridge_fit", "latency_lasso_fit", "score_incident_risk",
    "staged_model_fit", "incident_tree_categorical", "incident_risk_by_cpu", "latency_model_comparison",
    # alert notes
    "tokenize_notes", "regex_tokenize_notes", "note_token_counts", "hashed_note_terms", "note_tf_idf",
    "embed_notes", "severity_naive_bayes",
    # documents, cells, requests, log lines, ratings
    "index_documents", "search_documents_page", "search_documents_term", "search_documents_range",
    "flatten_web_cells", "latest_web_cells", "sign_api_requests", "split_log_words", "total_line_length",
    "dashboard_als_evaluate", "dashboard_recommendations", "recommender_error_by_dashboard", "dashboard_scoreboard",
    "dashboard_affinity_rules", "index_field_types", "metric_documents_load",
    # daily reviews of hosts, and their incidents
    "host_daily_review", "note_incident_agreement", "low_space_episodes", "incident_training_table",
    # streams
    "stream_value_count", "stream_offset_ranges", "stream_concat_by_key", "stream_tee_log",
    "record_stream_ingest", "stream_enrich_records", "mirror_topic_records", "top_message_keys_approx",
    "stream_word_count", "streaming_disk_forecast", "stream_low_space_alerts", "stream_exhaustion_alerts",
    "stream_index_documents",
]


def jobs() -> dict[str, Job]:
    """Name -> job function."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name in JOB_NAMES:
            if name not in found and hasattr(module, name):
                found[name] = getattr(module, name)
    missing = [n for n in JOB_NAMES if n not in found]
    if missing:
        raise LookupError(f"jobs without a function: {missing}")
    return found


def run(spark: SparkSession, name: str, tables: str, **options) -> DataFrame:
    """Run job ``name`` over the tables folder."""
    return jobs()[name](spark, tables, **options)
