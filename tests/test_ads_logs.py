import pytest

from lakezones.plans import ads, ads_sql, server_logs as logs, server_logs_sql as lsql
from oracle import assert_same

CASES = [
    ("ads_performance", ads.ads_performance_report, ads_sql.ADS_PERFORMANCE_SQL, True),
    ("ctr_by_platform", ads.ctr_by_platform_objective_report, ads_sql.CTR_BY_PLATFORM_OBJECTIVE_SQL, False),
    ("ratio_audit", ads.ad_ratio_audit_report, ads_sql.AD_RATIO_AUDIT_SQL, False),
    ("rollup", ads.campaign_rollup_report, ads_sql.CAMPAIGN_ROLLUP_SQL, False),
    ("active", ads.active_ads_per_day_report, ads_sql.ACTIVE_ADS_PER_DAY_SQL, False),
    ("merges", ads.ad_dedup_merges_report, ads_sql.AD_DEDUP_MERGES_SQL, False),
    ("logs_summary", logs.logs_summary_report, lsql.LOGS_SUMMARY_SQL, True),
    ("slowest", logs.slowest_users_per_day_report, lsql.SLOWEST_USERS_PER_DAY_SQL, False),
    ("by_event", logs.response_time_by_event_report, lsql.RESPONSE_TIME_BY_EVENT_SQL, False),
    ("error_rate", logs.error_rate_by_day_report, lsql.ERROR_RATE_BY_DAY_SQL, False),
    ("unparsed", logs.unparsed_log_lines_report, lsql.UNPARSED_LOG_LINES_SQL, False),
    ("late", logs.late_log_lines_report, lsql.LATE_LOG_LINES_SQL, False),
    ("anomalies", logs.response_time_anomalies_report, lsql.RESPONSE_TIME_ANOMALIES_SQL, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, tables_mid, name, job, query, ordered):
    assert_same(job(spark, tables_mid), tables_mid, query, ordered=ordered)


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql_on_odd_rows(spark, tables_odd, name, job, query, ordered):
    assert_same(job(spark, tables_odd), tables_odd, query, ordered=ordered)


def test_cleansed_ads_round_trip(spark, tables_odd):
    stored = ads.cleanse_ads_table(spark, tables_odd)
    assert stored.columns == list(ads.CLEANSED_COLUMNS)
    assert_same(stored, tables_odd, ads_sql.CLEANSE_ADS_SQL)


def test_cleansed_logs_round_trip(spark, tables_odd):
    stored = logs.cleanse_server_logs_table(spark, tables_odd)
    assert_same(stored, tables_odd, lsql.CLEANSE_SERVER_LOGS_SQL)


def test_logs_land_as_json_lines(spark, tables_odd):
    landed = logs.land_logs_as_json_lines(spark, tables_odd)
    assert_same(landed, tables_odd, lsql.LAND_LOGS_AS_JSON_LINES_SQL)


def test_zone_reconciliation_and_inventory(spark, tables_odd):
    from lakezones.plans import zone, zone_sql
    assert_same(zone.cleanse_reconciliation(spark, tables_odd), tables_odd,
                zone_sql.CLEANSE_RECONCILIATION_SQL)
    assert_same(zone.raw_zone_day_inventory(spark, tables_odd), tables_odd,
                zone_sql.RAW_ZONE_DAY_INVENTORY_SQL)
