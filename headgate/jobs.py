"""Job registry. Each job is called as `job(spark, source, **options)`; see `headgate.plans`."""

from headgate.plans.churn.assessment import (
    churn_backtest,
    churn_lift_table,
    churn_model_holdout,
    churn_odds_ratios,
    feature_label_statistics,
)
from headgate.plans.churn.scoring import (
    churn_batch_scores,
    churn_score_followup,
    churn_score_reasons,
)
from headgate.plans.churn.training import (
    churn_daily_job,
    churn_model_promotion,
    churn_model_tuning,
    churn_training_set,
)
from headgate.plans.clickstream.audits import (
    clickstream_profile,
    event_duplicate_keys,
    event_type_counts,
    event_type_drift,
    heavy_keys_approx,
    late_event_audit,
    raw_scan_count,
    stream_offset_audit,
)
from headgate.plans.clickstream.behaviour import (
    active_users_approx,
    conversion_funnel,
    retention_cohorts,
)
from headgate.plans.clickstream.event_table import (
    clickstream_daily_validation,
    clickstream_merge,
    event_date_versions,
)
from headgate.plans.customers.hourly_chain import customer_files_to_report_job
from headgate.plans.customers.ingest import customer_file_ingest, feed_schema_drift
from headgate.plans.customers.monitoring import (
    delivery_reconciliation,
    landing_volume_anomalies,
    source_delivery_gaps,
    source_null_rates,
)
from headgate.plans.customers.records import (
    customer_history,
    customer_identity_clusters,
    customer_status_changes,
    customer_upsert,
)
from headgate.plans.customers.report import (
    customer_report_job,
    customer_summary,
    hourly_report_backfill,
)
from headgate.plans.customers.validation import (
    customer_duplicate_keys,
    customer_row_quarantine,
    customer_validation_gate,
    customer_validation_stats,
    customers_profile,
    gated_publish,
    hourly_validation,
)
from headgate.plans.features.incremental import user_features_incremental
from headgate.plans.features.monitoring import (
    feature_drift,
    feature_freshness_check,
    feature_quantiles_approx,
)
from headgate.plans.features.over_time import (
    user_features_at_purchase,
    user_features_backfill,
    user_features_recent,
    user_session_features,
)
from headgate.plans.features.table import (
    feature_preview,
    feature_table_changes,
    feature_table_job,
    feature_table_replace,
    user_features,
)
from headgate.plans.operations.compaction import event_table_compaction_job
from headgate.plans.operations.metrics import (
    latest_run_metrics,
    run_gate_breaches,
    run_metrics_collect,
    run_row_count_changes,
    run_schedule_gaps,
    run_step_health,
)
from headgate.plans.operations.profiling import (
    table_fingerprint,
    table_summary,
    table_summary_approx,
)
from headgate.plans.operations.refresh import versioned_refresh_job
from headgate.plans.operations.scheduled_run import scheduled_run_resume
from headgate.plans.operations.seeds import clickstream_seed_job, customers_seed_job
from headgate.streaming.customers import stream_customer_summary
from headgate.streaming.event_chain import clickstream_broker_to_features_job
from headgate.streaming.features import stream_churn_scores, stream_user_features
from headgate.streaming.ingest import clickstream_stream_ingest
from headgate.streaming.monitors import (
    stream_hourly_event_counts,
    stream_null_rate_monitor,
)
from headgate.streaming.sessions import stream_inactivity_alerts, stream_user_sessions

JOBS = (
    # Customers
    customer_file_ingest,
    feed_schema_drift,
    delivery_reconciliation,
    source_null_rates,
    source_delivery_gaps,
    landing_volume_anomalies,
    customer_upsert,
    customer_history,
    customer_status_changes,
    customer_identity_clusters,
    customer_report_job,
    customer_summary,
    hourly_report_backfill,
    customer_validation_gate,
    customer_validation_stats,
    customers_profile,
    gated_publish,
    hourly_validation,
    customer_row_quarantine,
    customer_duplicate_keys,
    customer_files_to_report_job,
    # Clickstream
    raw_scan_count,
    clickstream_profile,
    event_type_counts,
    event_type_drift,
    event_duplicate_keys,
    late_event_audit,
    stream_offset_audit,
    heavy_keys_approx,
    conversion_funnel,
    retention_cohorts,
    active_users_approx,
    clickstream_merge,
    clickstream_daily_validation,
    event_date_versions,
    # Features
    user_features_incremental,
    feature_freshness_check,
    feature_drift,
    feature_quantiles_approx,
    user_features_backfill,
    user_features_recent,
    user_features_at_purchase,
    user_session_features,
    user_features,
    feature_preview,
    feature_table_job,
    feature_table_replace,
    feature_table_changes,
    # Churn
    feature_label_statistics,
    churn_odds_ratios,
    churn_model_holdout,
    churn_backtest,
    churn_lift_table,
    churn_batch_scores,
    churn_score_reasons,
    churn_score_followup,
    churn_training_set,
    churn_daily_job,
    churn_model_tuning,
    churn_model_promotion,
    # Operations
    run_metrics_collect,
    latest_run_metrics,
    run_row_count_changes,
    run_step_health,
    run_gate_breaches,
    table_summary,
    table_summary_approx,
    table_fingerprint,
    scheduled_run_resume,
    customers_seed_job,
    clickstream_seed_job,
    run_schedule_gaps,
    versioned_refresh_job,
    event_table_compaction_job,
    # Streaming
    clickstream_broker_to_features_job,
    stream_customer_summary,
    stream_user_features,
    stream_churn_scores,
    clickstream_stream_ingest,
    stream_hourly_event_counts,
    stream_null_rate_monitor,
    stream_user_sessions,
    stream_inactivity_alerts,
)
