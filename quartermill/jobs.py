"""Registry of the jobs exposed by the CLI, in pipeline order."""

from quartermill import catalog
from quartermill.plans import (
    exploration,
    features,
    fetching,
    forecasts,
    history,
    loads,
    model_upkeep,
    replies,
    shared_models,
    upkeep,
)
from quartermill.streaming import features as streamed_features
from quartermill.streaming import monitoring
from quartermill.streaming import tables as streamed_tables

_FUNCTIONS = (
    fetching.fetch_provider_replies,
    fetching.refetch_worklist,
    fetching.retry_chains,
    replies.parse_company_profiles,
    replies.audit_profile_fields,
    replies.list_metric_keys,
    replies.flatten_metric_series,
    replies.pivot_quarterly_series,
    replies.periods_without_eps,
    replies.growth_for_all_metrics,
    replies.reject_responses,
    replies.quarantine_bad_periods,
    loads.extract_and_load,
    loads.load_companies,
    loads.load_financial_metrics,
    loads.load_annual_metrics,
    loads.append_staged_metrics,
    loads.load_new_replies,
    loads.resume_stopped_load,
    upkeep.upsert_staged_metrics,
    upkeep.upsert_companies,
    upkeep.dedupe_financial_metrics,
    upkeep.metrics_with_company,
    upkeep.orphan_metrics,
    upkeep.validate_store,
    upkeep.reconcile_annual_eps,
    upkeep.mistyped_symbols,
    upkeep.suspected_share_splits,
    upkeep.repair_share_splits,
    history.company_history,
    history.metric_revision_history,
    history.ignored_restatements,
    history.metrics_as_of,
    features.model_features,
    features.preprocessed_metrics,
    features.trailing_averages,
    features.preview_latest_features,
    features.symbol_features,
    features.select_training_rows,
    features.clean_feature_rows,
    features.latest_clean_rows,
    features.model_readiness,
    features.temporal_split,
    features.standardized_features,
    features.refresh_changed_features,
    exploration.series_gaps,
    exploration.series_coverage,
    exploration.feature_loss_reasons,
    exploration.imputation_backtest,
    exploration.feature_correlations,
    exploration.sector_quarter_summary,
    exploration.sector_growth_leaders,
    exploration.approx_feature_quantiles,
    exploration.approx_fetch_redundancy,
    exploration.approx_heavy_symbols,
    exploration.sample_symbols_by_sector,
    forecasts.refresh_and_evaluate,
    forecasts.evaluate_forecasts,
    forecasts.evaluate_forecasts_unmasked,
    forecasts.fit_symbol_models,
    forecasts.stationarity_series,
    forecasts.holdout_forecasts,
    forecasts.draw_charts,
    forecasts.export_chart_files,
    forecasts.residual_diagnostics,
    forecasts.bootstrap_verdict_confidence,
    forecasts.sector_scorecard,
    forecasts.next_quarter_forecast,
    forecasts.recursive_eps_forecast,
    forecasts.walk_forward_backtest,
    forecasts.feature_ablation,
    forecasts.ridge_model_selection,
    forecasts.baseline_errors,
    forecasts.smoothing_baseline,
    forecasts.stationarity_test,
    shared_models.pooled_model,
    shared_models.sector_models,
    shared_models.score_latest_quarters,
    shared_models.robust_sector_models,
    shared_models.growth_direction_classifier,
    shared_models.nonlinear_growth_model,
    shared_models.peer_clusters,
    shared_models.approx_nearest_peers,
    model_upkeep.feature_drift,
    model_upkeep.retrain_and_promote,
    model_upkeep.forecast_intervals,
    model_upkeep.point_in_time_backtest,
    streamed_tables.stream_load_metrics,
    streamed_tables.stream_company_profiles,
    streamed_tables.stream_upsert_metrics,
    streamed_tables.stream_restatement_alerts,
    streamed_features.stream_features,
    streamed_features.stream_score_forecasts,
    monitoring.stream_fetch_health,
    monitoring.stream_rate_limit_bursts,
    catalog.read_table,
    catalog.run_sql,
    catalog.compact_table,
)

JOBS = {function.__name__: function for function in _FUNCTIONS}
