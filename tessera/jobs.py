"""The library's named jobs: job name -> function of (spark, data_dir)."""

from __future__ import annotations

from tessera.plans import (
    brake,
    driver_types,
    exports,
    flights,
    heart,
    loans,
    players,
    requests,
    sightings,
    tumour,
    tumour_boosting,
    tumour_scoring,
    tumour_training,
)
from tessera.streaming import jobs as streaming_jobs

JOBS = {
    "brake_arithmetic_columns": brake.brake_arithmetic_columns,
    "brake_arrival_batch_scoring": driver_types.brake_arrival_batch_scoring,
    "brake_arrival_drift": brake.brake_arrival_drift,
    "brake_arrival_stream_scoring": streaming_jobs.brake_arrival_stream_scoring,
    "brake_arrival_validation": brake.brake_arrival_validation,
    "brake_assign_folds": brake.brake_assign_folds,
    "brake_bootstrap_resample": brake.brake_bootstrap_resample,
    "brake_distance_regression": brake.brake_distance_regression,
    "brake_events_dimensions": brake.brake_events_dimensions,
    "brake_events_tail": brake.brake_events_tail,
    "brake_history_overlay": brake.brake_history_overlay,
    "brake_road_type_dummies": brake.brake_road_type_dummies,
    "brake_rows_to_json": brake.brake_rows_to_json,
    "brake_sample_fraction": brake.brake_sample_fraction,
    "brake_stratified_split": brake.brake_stratified_split,
    "brake_summary_quartiles": brake.brake_summary_quartiles,
    "brake_time_density": brake.brake_time_density,
    "brake_vehicle_days_stream": streaming_jobs.brake_vehicle_days_stream,
    "driver_type_bootstrap_tuning": driver_types.driver_type_bootstrap_tuning,
    "driver_type_cv_scores": driver_types.driver_type_cv_scores,
    "driver_type_forest_cv": driver_types.driver_type_forest_cv,
    "driver_type_probabilities": driver_types.driver_type_probabilities,
    "driver_type_profile": brake.driver_type_profile,
    "driver_type_stacked_totals": brake.driver_type_stacked_totals,
    "flight_delay_approx_quartiles": flights.flight_delay_approx_quartiles,
    "flight_delay_by_plane": flights.flight_delay_by_plane,
    "flight_delay_carryover": flights.flight_delay_carryover,
    "flight_delay_filter": flights.flight_delay_filter,
    "flight_delay_spline": flights.flight_delay_spline,
    "flight_delay_trend": flights.flight_delay_trend,
    "flight_legs_in_order": flights.flight_legs_in_order,
    "heart_assemble_features": heart.heart_assemble_features,
    "heart_describe_columns": heart.heart_describe_columns,
    "heart_encode_categories": heart.heart_encode_categories,
    "heart_failure_forest_training": heart.heart_failure_forest_training,
    "heart_failure_request_scoring": heart.heart_failure_request_scoring,
    "heart_failure_model_evaluation": heart.heart_failure_model_evaluation,
    "heart_failure_risk_factors": heart.heart_failure_risk_factors,
    "heart_index_strings": heart.heart_index_strings,
    "heart_times_ten_udf": heart.heart_times_ten_udf,
    "heart_weighted_split": heart.heart_weighted_split,
    "driver_type_request_scoring": requests.driver_type_request_scoring,
    "loan_sector_commitments": loans.loan_sector_commitments,
    "loan_projects_head": loans.loan_projects_head,
    "loan_region_counts": loans.loan_region_counts,
    "loan_sector_names": loans.loan_sector_names,
    "loan_top_regions": loans.loan_top_regions,
    "player_career_seasons": players.player_career_seasons,
    "request_batch_scoring": requests.request_batch_scoring,
    "request_stream_scoring": streaming_jobs.request_stream_scoring,
    "scoring_request_decode": requests.scoring_request_decode,
    "service_bay_driver_report": driver_types.service_bay_driver_report,
    "sightings_yearly_totals": sightings.sightings_yearly_totals,
    "tumour_accuracy_error": tumour_scoring.tumour_accuracy_error,
    "tumour_area_automatic_histogram": tumour.tumour_area_automatic_histogram,
    "tumour_area_histogram": tumour.tumour_area_histogram,
    "tumour_area_worst_totals": tumour.tumour_area_worst_totals,
    "tumour_auto_prepare": tumour.tumour_auto_prepare,
    "tumour_automated_forest": tumour_training.tumour_automated_forest,
    "tumour_automated_gbt": tumour_training.tumour_automated_gbt,
    "tumour_batch_scoring": tumour_training.tumour_batch_scoring,
    "tumour_boost_pipeline_scoring": tumour_boosting.tumour_boost_pipeline_scoring,
    "tumour_confusion_matrix": tumour_scoring.tumour_confusion_matrix,
    "tumour_discover_fields": tumour.tumour_discover_fields,
    "tumour_exact_split": tumour.tumour_exact_split,
    "tumour_feature_importance": tumour_scoring.tumour_feature_importance,
    "tumour_forest_training": tumour_training.tumour_forest_training,
    "tumour_impute_missing": tumour.tumour_impute_missing,
    "tumour_learning_curve": tumour_boosting.tumour_learning_curve,
    "tumour_lift_table": tumour_scoring.tumour_lift_table,
    "tumour_linear_normalize": tumour_scoring.tumour_linear_normalize,
    "tumour_logistic_training": tumour_training.tumour_logistic_training,
    "tumour_logit_grade": tumour_scoring.tumour_logit_grade,
    "tumour_logit_scoring": tumour_scoring.tumour_logit_scoring,
    "tumour_malignant_flag": tumour.tumour_malignant_flag,
    "tumour_mean_columns": tumour.tumour_mean_columns,
    "tumour_mlp_training": tumour_training.tumour_mlp_training,
    "tumour_model_evaluation": tumour_training.tumour_model_evaluation,
    "tumour_model_selection": tumour_training.tumour_model_selection,
    "tumour_name_normalize": tumour.tumour_name_normalize,
    "tumour_net_importance": tumour_scoring.tumour_net_importance,
    "tumour_net_scoring": tumour_scoring.tumour_net_scoring,
    "tumour_pca_boost_tuning": tumour_boosting.tumour_pca_boost_tuning,
    "tumour_pca_project": tumour.tumour_pca_project,
    "tumour_pr_curve": tumour_scoring.tumour_pr_curve,
    "tumour_propensity_adjust": tumour_scoring.tumour_propensity_adjust,
    "tumour_propensity_fit": tumour_scoring.tumour_propensity_fit,
    "tumour_refine_flow": exports.tumour_refine_flow,
    "tumour_regularized_boosting": tumour_boosting.tumour_regularized_boosting,
    "tumour_roc_curve": tumour_scoring.tumour_roc_curve,
    "tumour_scale_features": tumour.tumour_scale_features,
    "tumour_schema_profile": tumour.tumour_schema_profile,
    "tumour_split_join_export": exports.tumour_split_join_export,
    "tumour_three_way_split": tumour.tumour_three_way_split,
    "tumour_threshold_metrics": tumour_scoring.tumour_threshold_metrics,
    "tumour_tree_importance": tumour_training.tumour_tree_importance,
    "tumour_truncated_scoring": tumour_boosting.tumour_truncated_scoring,
    "tumour_undiagnosed_worklist": tumour_scoring.tumour_undiagnosed_worklist,
}
