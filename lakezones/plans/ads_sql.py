"""Oracle SQL (DuckDB dialect) for the ad jobs over ``raw_ads``."""

_INT = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(trim({c}), '.', 1) AS BIGINT) END"""
_DBL = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim({c}) AS DOUBLE) END"""
_MONEY = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"""
_DAY = r"""CASE WHEN regexp_full_match(split_part({c}, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(split_part({c}, ' ', 1) AS DATE) END"""


def _typed_select(source: str) -> str:
    return f"""SELECT campaign_id, campaign_name, ad_set_name, ad_id, ad_name, platform, objective,
    {_DAY.format(c='start_date')} AS start_date,
    {_DAY.format(c='end_date')} AS end_date,
    {_MONEY.format(c='budget')} AS budget,
    {_INT.format(c='impressions')} AS impressions,
    {_INT.format(c='clicks')} AS clicks,
    {_DBL.format(c='ctr')} AS ctr,
    {_MONEY.format(c='cpc')} AS cpc,
    {_INT.format(c='conversions')} AS conversions,
    {_DBL.format(c='conversion_rate')} AS conversion_rate,
    {_MONEY.format(c='cost_per_conversion')} AS cost_per_conversion
  FROM {source}"""


_FILLED_SELECT = """SELECT campaign_id, campaign_name, ad_set_name, ad_id,
    coalesce(ad_name, 'Unknown Ad') AS ad_name,
    coalesce(platform, 'Unknown') AS platform,
    coalesce(objective, 'Unknown') AS objective,
    start_date, end_date, budget,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    coalesce(ctr, 0.0) AS ctr, coalesce(cpc, 0)::DECIMAL(18,2) AS cpc,
    coalesce(conversions, 0) AS conversions,
    coalesce(conversion_rate, 0.0) AS conversion_rate,
    cost_per_conversion, start_date AS "date"
  FROM typed_ads"""

TYPED_ADS_CTE = f"typed_ads AS ({_typed_select('raw_ads')})"
FILLED_ADS_CTE = TYPED_ADS_CTE + f",\nfilled_ads AS ({_FILLED_SELECT})"

CLEANSED_ADS_CTE = FILLED_ADS_CTE + """,
ranked_ads AS (
  SELECT *, row_number() OVER (
    PARTITION BY ad_name, platform, objective
    ORDER BY start_date NULLS LAST, ad_id NULLS LAST, campaign_id NULLS LAST,
             campaign_name NULLS LAST, ad_set_name NULLS LAST, ad_name NULLS LAST,
             platform NULLS LAST, objective NULLS LAST, end_date NULLS LAST,
             budget NULLS LAST, impressions NULLS LAST, clicks NULLS LAST, ctr NULLS LAST,
             cpc NULLS LAST, conversions NULLS LAST, conversion_rate NULLS LAST,
             cost_per_conversion NULLS LAST) AS rn
  FROM filled_ads),
ads AS (SELECT * EXCLUDE (rn) FROM ranked_ads WHERE rn = 1)"""

CLEANSE_ADS_SQL = "WITH " + CLEANSED_ADS_CTE + "\nSELECT * FROM ads"

ADS_PERFORMANCE_SQL = "WITH " + CLEANSED_ADS_CTE + """
SELECT ad_name, avg(ctr) AS avg_ctr FROM ads GROUP BY ad_name
ORDER BY avg_ctr DESC NULLS LAST, ad_name ASC LIMIT 10"""

CTR_BY_PLATFORM_OBJECTIVE_SQL = "WITH " + CLEANSED_ADS_CTE + """
SELECT platform, objective, count(*) AS ads, avg(ctr) AS avg_ctr,
       sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       CASE WHEN sum(impressions) = 0 THEN NULL
            ELSE 100.0 * sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS computed_ctr
FROM ads GROUP BY platform, objective"""

AD_RATIO_AUDIT_SQL = "WITH " + TYPED_ADS_CTE + """,
d AS (SELECT DISTINCT ad_id, ctr, clicks, impressions FROM typed_ads
      WHERE ctr IS NOT NULL AND clicks IS NOT NULL AND impressions > 0)
SELECT ad_id, ctr, 100 * clicks::DOUBLE / impressions AS computed_ctr FROM d
WHERE abs(ctr - 100 * clicks::DOUBLE / impressions) > 0.5"""

CAMPAIGN_ROLLUP_SQL = "WITH " + (
    f"typed_ads AS ({_typed_select('raw_ads')}),\n"
    f"filled_ads AS (SELECT DISTINCT * FROM ({_FILLED_SELECT}))") + """
SELECT campaign_id, ad_set_name, CASE WHEN grouping(ad_set_name) = 0 THEN 'ad_set' ELSE 'campaign' END AS level, count(*) AS ads, sum(budget)::DECIMAL(28,2) AS budget,
       sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(clicks * cpc)::DECIMAL(38,2) AS cost
FROM filled_ads GROUP BY GROUPING SETS ((campaign_id, ad_set_name), (campaign_id))"""

ACTIVE_ADS_PER_DAY_SQL = "WITH " + CLEANSED_ADS_CTE + """,
days AS (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day, platform
         FROM ads WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT day, count(*) AS ads, count(DISTINCT platform) AS platforms FROM days GROUP BY day"""

AD_DEDUP_MERGES_SQL = "WITH " + FILLED_ADS_CTE + """
SELECT ad_name, platform, objective, count(*) AS "rows",
       count(DISTINCT ad_id) AS distinct_ad_ids, count(DISTINCT start_date) AS distinct_days
FROM filled_ads GROUP BY ad_name, platform, objective"""
