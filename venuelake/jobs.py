"""Catalogue of runnable jobs: name -> function of (spark, data_dir).

Each job reads the feed's tables under ``data_dir`` (``bronze_records``,
``listing_messages``, ``listing_pages``, ``service_catalog``) and returns a
DataFrame; jobs that land or publish data write under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from venuelake.plans import (
    bronze_checks,
    closures,
    crawl,
    daily_crawl,
    dashboard,
    drift,
    gold,
    history,
    lineage,
    messages,
    network,
    silver,
    snapshot,
    star_history,
    streams,
    warehouse,
)

_MODULES = [silver, gold, dashboard, bronze_checks, history, crawl, messages, streams, snapshot,
            warehouse, daily_crawl, network, drift, star_history, closures, lineage]

_NAMES = {
    silver: ["latest_listing_per_club", "silver_clubs", "silver_facilities", "silver_features",
             "silver_activities", "silver_club_plans", "silver_schedules"],
    gold: ["build_gold_models", "dim_club", "dim_facility", "dim_feature", "dim_activity", "dim_plan",
           "bridge_club_facility", "bridge_club_feature", "bridge_club_activity", "bridge_club_plan",
           "fact_schedule", "gold_data_tests", "unique_violations", "relationship_orphans",
           "service_name_conflicts", "plan_name_variants"],
    dashboard: ["kpi_overview", "kpi_geography", "kpi_plans", "kpi_services", "dashboard_measures",
                "clubs_by_city", "club_distance_bands", "service_coverage", "plan_pricing", "club_detail"],
    bronze_checks: ["bronze_profile_shape", "bronze_null_profile", "bronze_duplicate_keys",
                    "silver_duplicate_summary", "bronze_schema_report", "bronze_preview",
                    "bronze_type_validation", "late_landed_records", "schedule_unmapped_keys",
                    "catalog_relationship_check", "approx_clubs_per_day", "approx_price_quantiles"],
    history: ["club_presence", "club_price_changes", "price_change_summary", "club_scd2_history", "club_openings_closures",
              "service_changes", "promotion_periods", "club_current_state", "history_daily_run"],
    crawl: ["unnest_listing_pages", "crawl_listings_to_topic", "pending_listing_pages",
            "crawl_chain_reachability", "crawl_fetch_summary"],
    messages: ["decode_listing_messages", "quarantine_bad_messages", "redelivered_messages"],
    streams: ["land_bronze_stream", "stream_landing_counts", "streaming_club_state"],
    snapshot: ["bronze_to_silver", "landed_lines_to_silver", "silver_to_warehouse", "daily_snapshot_run"],
    warehouse: ["warehouse_incremental_load"],
    daily_crawl: ["crawl_to_dashboard"],
    drift: ["landed_schema_drift"],
    star_history: ["historical_star_schema"],
    closures: ["club_closure_status"],
    lineage: ["message_lineage"],
    network: ["nearest_club", "club_weekly_hours", "kpi_trends"],
}

JOBS = {name: getattr(module, name) for module in _MODULES for name in _NAMES[module]}
