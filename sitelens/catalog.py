"""Catalogue of the reports by name, for the command line and the tests.

Each entry takes (spark, root) — ``root`` being the folder of the raw tables —
and returns the report as a DataFrame. Jobs write their tables on the way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitelens.plans import (
    analytics,
    approx,
    comparisons,
    indicators,
    jobs,
    layouts,
    networks,
    publishing,
    quality,
    risks,
    scorecard,
    sites,
    upkeep,
)
from sitelens.plans import visit_reports as reports
from sitelens.streaming import streams

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # site detail and its parts
    "site_detail": sites.run_site_detail,
    "site_detail_replica": sites.run_site_detail_replica,
    "current_snapshot": sites.run_current_snapshot,
    "site_profile": sites.run_site_profile,
    "latest_site_registry": sites.run_latest_site_registry,
    "site_reference": sites.run_site_reference,
    "clean_site_names": sites.run_clean_site_names,
    "person_names": sites.run_person_names,
    "event_row_ids": sites.run_event_row_ids,
    "visit_type_recode": sites.run_visit_type_recode,
    "site_milestone_timeline": sites.run_site_milestone_timeline,
    # visit reports
    "mvr_aging": reports.run_mvr_aging,
    "mvrs_outstanding": reports.run_mvrs_outstanding,
    "mvrs_overdue": reports.run_mvrs_overdue,
    "mvr_aging_kpi": reports.run_mvr_aging_kpi,
    "mvr_aging_kpi_corrected": reports.run_mvr_aging_kpi_corrected,
    "business_day_age": reports.run_business_day_age,
    "open_reports_by_monitor": reports.run_open_reports_by_monitor,
    "report_turnaround": reports.run_report_turnaround,
    "monitor_visit_cadence": reports.run_monitor_visit_cadence,
    "monitor_backlog_trend": reports.run_monitor_backlog_trend,
    "conflicting_visit_ends": reports.run_conflicting_visit_ends,
    "report_age_by_country": reports.run_report_age_by_country,
    "site_visit_gaps": reports.run_site_visit_gaps,
    # indicators
    "co_status_kpi": indicators.run_co_status_kpi,
    "open_item_age": indicators.run_open_item_age,
    "investigator_payments_kpi": indicators.run_investigator_payments_kpi,
    "investigator_payments_kpi_corrected": indicators.run_investigator_payments_kpi_corrected,
    "query_aging_kpi": indicators.run_query_aging_kpi,
    "query_aging_kpi_corrected": indicators.run_query_aging_kpi_corrected,
    "query_aging_by_site": indicators.run_query_aging_by_site,
    "query_backlog_by_form": indicators.run_query_backlog_by_form,
    "site_data_entry_kpi": indicators.run_site_data_entry_kpi,
    "site_data_entry_kpi_corrected": indicators.run_site_data_entry_kpi_corrected,
    "query_resolution_time": indicators.run_query_resolution_time,
    "site_activation_kpi": indicators.run_site_activation_kpi,
    "indicator_board": jobs.indicator_board,
    "indicator_refresh": jobs.indicator_refresh,
    # scorecard
    "kpi_raw": scorecard.run_kpi_raw,
    "kpi_raw_corrected": scorecard.run_kpi_raw_corrected,
    "kpi_category_raw": scorecard.run_kpi_category_raw,
    "project_kpi": scorecard.run_project_kpi,
    "project_kpi_corrected": scorecard.run_project_kpi_corrected,
    "current_attributes": scorecard.run_current_attributes,
    "latest_comments": scorecard.run_latest_comments,
    "worst_current_rating": scorecard.run_worst_current_rating,
    "unknown_rating_codes": scorecard.run_unknown_rating_codes,
    "unmapped_planning_entities": scorecard.run_unmapped_planning_entities,
    "rating_change_counts": scorecard.run_rating_change_counts,
    "rating_validity_intervals": scorecard.run_rating_validity_intervals,
    "category_rating_history": scorecard.run_category_rating_history,
    "comments_over_limit": scorecard.run_comments_over_limit,
    "ratings_during_visits": risks.run_ratings_during_visits,
    "red_rating_comments": risks.run_red_rating_comments,
    "scorecard_refresh": jobs.scorecard_refresh,
    "scorecard_snapshot_append": jobs.scorecard_snapshot_append,
    # data quality
    "repeated_event_rows": quality.run_repeated_event_rows,
    "stale_site_events": quality.run_stale_site_events,
    "tied_site_history": quality.run_tied_site_history,
    "multi_primary_sites": quality.run_multi_primary_sites,
    "pi_name_conflicts": quality.run_pi_name_conflicts,
    "unmatched_site_events": quality.run_unmatched_site_events,
    "visits_without_facts": quality.run_visits_without_facts,
    "project_site_footprint": quality.run_project_site_footprint,
    "load_site_events_validated": quality.run_load_site_events_validated,
    # comparisons
    "reported_vs_computed_ratings": comparisons.run_reported_vs_computed_ratings,
    "site_detail_reconciliation": comparisons.run_site_detail_reconciliation,
    # networks
    "master_project_groups": networks.run_master_project_groups,
    "facility_site_clusters": networks.run_facility_site_clusters,
    "pi_site_network": networks.run_pi_site_network,
    "linked_investigators": networks.run_linked_investigators,
    # jobs
    "nightly_site_refresh": jobs.nightly_site_refresh,
    "resumable_nightly_refresh": jobs.resumable_nightly_refresh,
    "promote_site_detail": jobs.promote_site_detail,
    "site_events_upsert": jobs.site_events_upsert,
    "incremental_site_detail": jobs.incremental_site_detail,
    "marked_snapshot": layouts.run_marked_snapshot,
    "site_detail_by_buckets": layouts.run_site_detail_by_buckets,
    "publish_reporting_tables": publishing.publish_reporting_tables,
    "project_extracts": publishing.project_extracts,
    "site_load_audit": publishing.site_load_audit,
    "visit_report_upkeep": upkeep.visit_report_upkeep,
    # streaming
    "site_events_stream_latest": streams.run_site_events_stream_latest,
    "open_reports_stream": streams.run_open_reports_stream,
    "latest_rating_stream": streams.run_latest_rating_stream,
    "query_aging_stream": streams.run_query_aging_stream,
    "weekly_site_activity": streams.run_weekly_site_activity,
    "long_red_alerts": streams.run_long_red_alerts,
    # approximate
    "approx_sites_per_project": approx.run_approx_sites_per_project,
    "approx_query_age_quantiles": approx.run_approx_query_age_quantiles,
    "approx_report_lag_median": approx.run_approx_report_lag_median,
    "approx_top_query_sites": approx.run_approx_top_query_sites,
    "approx_distinct_open_queries": approx.run_approx_distinct_open_queries,
    # analytics
    "late_report_model": analytics.run_late_report_model,
    "site_risk_segments": analytics.run_site_risk_segments,
    "rating_direction_forecast": analytics.run_rating_direction_forecast,
    "comment_themes": analytics.run_comment_themes,
}
