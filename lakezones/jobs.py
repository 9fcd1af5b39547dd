"""Registry of the lake's jobs by name.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakezones.plans import (actions, ads, audience, catalog, customer_records, customers, kpis, lake, landing, large_files, messages,
                             models, quality, server_logs, social, transactions, zone)
from lakezones.streaming import actions as stream_actions
from lakezones.streaming import cleanse as stream_cleanse
from lakezones.streaming import landing as stream_landing
from lakezones.streaming import running as stream_running
from lakezones.streaming import topics as stream_topics

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "cleanse_transactions": transactions.cleanse_transactions_table,
    "cleanse_transactions_csv": transactions.cleanse_transactions_csv_table,
    "cleanse_from_raw_csv_zone": transactions.cleanse_from_raw_csv_zone,
    "top_products": transactions.top_products_report,
    "daily_transaction_counts": transactions.daily_transaction_counts_report,
    "revenue_by_day": transactions.revenue_by_day_report,
    "top_products_per_day": transactions.top_products_per_day_report,
    "payment_method_mix": transactions.payment_method_mix_report,
    "incomplete_rate_by_product": transactions.incomplete_rate_by_product_report,
    "user_spend_summary": transactions.user_spend_summary_report,
    "repeat_buyers": transactions.repeat_buyers_report,
    "conflicting_transaction_ids": transactions.conflicting_transaction_ids_report,
    "transactions_in_date_range": transactions.transactions_in_date_range,
    "product_copurchase_pairs": transactions.product_copurchase_pairs_report,
    "cleanse_ads": ads.cleanse_ads_table,
    "ads_performance": ads.ads_performance_report,
    "ctr_by_platform_objective": ads.ctr_by_platform_objective_report,
    "ad_ratio_audit": ads.ad_ratio_audit_report,
    "campaign_rollup": ads.campaign_rollup_report,
    "active_ads_per_day": ads.active_ads_per_day_report,
    "ad_dedup_merges": ads.ad_dedup_merges_report,
    "cleanse_server_logs": server_logs.cleanse_server_logs_table,
    "logs_summary": server_logs.logs_summary_report,
    "slowest_users_per_day": server_logs.slowest_users_per_day_report,
    "response_time_by_event": server_logs.response_time_by_event_report,
    "error_rate_by_day": server_logs.error_rate_by_day_report,
    "unparsed_log_lines": server_logs.unparsed_log_lines_report,
    "late_log_lines": server_logs.late_log_lines_report,
    "response_time_anomalies": server_logs.response_time_anomalies_report,
    "approx_response_time_quantiles": server_logs.response_time_quantiles_report,
    "land_logs_as_json_lines": server_logs.land_logs_as_json_lines,
    "cleanse_zone_run": zone.cleanse_zone_run,
    "cleanse_reconciliation": zone.cleanse_reconciliation,
    "reports_as_json": zone.reports_as_json,
    "serve_reports_from_zone": zone.serve_reports_from_zone,
    "daily_kpis": kpis.daily_kpis_report,
    "raw_zone_day_inventory": zone.raw_zone_day_inventory,
    "land_social_posts": social.land_social_posts,
    "normalize_post_timestamps": social.normalize_post_timestamps_report,
    "hashtag_counts_by_day": social.hashtag_counts_by_day_report,
    "hashtag_trends_7day": social.hashtag_trends_7day_report,
    "most_mentioned_users": social.most_mentioned_users_report,
    "mention_graph_components": social.mention_graph_components_report,
    "mention_influence_rank": social.mention_influence_rank_report,
    "user_action_counts": actions.user_action_counts_report,
    "purchase_funnel": actions.purchase_funnel_report,
    "latest_action_per_user": actions.latest_action_per_user_report,
    "user_action_sessions": actions.user_action_sessions_report,
    "clean_products": catalog.clean_products_table,
    "clean_users": catalog.clean_users_table,
    "top_products_with_titles": catalog.top_products_with_titles_report,
    "sales_by_category": catalog.sales_by_category_report,
    "category_demand_forecast": catalog.category_demand_forecast_report,
    "spend_by_city": catalog.spend_by_city_report,
    "ingest_landing_files": landing.ingest_landing_files,
    "unrouted_landing_files": landing.unrouted_landing_files,
    "reingest_modified_files": landing.reingest_modified_files,
    "backfill_missing_days": landing.backfill_missing_days,
    "ingest_large_files": large_files.ingest_large_files,
    "infer_csv_schema": large_files.infer_csv_schema,
    "raw_zone_quality": quality.raw_zone_quality,
    "rolling_active_users": audience.rolling_active_users_report,
    "purchases_by_latency": audience.purchases_by_latency_report,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "late_message_report": messages.late_message_report,
    "land_raw_zone": stream_topics.land_raw_zone,
    "stream_landing_files": stream_landing.stream_landing_files,
    "stream_dedup_transactions": stream_cleanse.stream_dedup_transactions,
    "stream_top_products": stream_cleanse.stream_top_products,
    "stream_logs_summary": stream_cleanse.stream_logs_summary,
    "hourly_actions_stream": stream_actions.hourly_actions_stream,
    "stream_campaign_spend": stream_running.stream_campaign_spend,
    "stream_hourly_error_rate": stream_running.stream_hourly_error_rate,
    "customer_merge": customer_records.customer_merge_table,
    "link_customer_records": customer_records.customer_links_report,
    "purchase_retention": customers.purchase_retention_report,
    "customer_overview": customers.customer_overview_report,
    "cleanse_landed_messages": lake.cleanse_landed_messages,
    "landing_to_reports": lake.landing_to_reports,
    "erase_users": customers.erase_users_from_tables,
    "approx_distinct_users_per_day": audience.approx_distinct_users_per_day_report,
    "approx_heavy_hitter_products": audience.heavy_hitter_products_report,
    "ad_conversion_model": models.ad_conversion_model_report,
    "user_segments": models.user_segments_report,
    "product_recommendations": models.product_recommendations_report,
}
