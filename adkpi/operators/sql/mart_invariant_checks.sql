-- Five laws of the mart against the ad log (needs the mart CTE).
, k AS (SELECT count(*) - count(DISTINCT (date, campaign_id, channel, country)) AS excess FROM mart)
, t AS (
  SELECT (SELECT coalesce(sum(impressions), 0) FROM mart) AS m_imp,
         (SELECT count(*) FILTER (WHERE event_type = 'impression') FROM ad_event_log) AS a_imp,
         (SELECT coalesce(sum(clicks), 0) FROM mart) AS m_clk,
         (SELECT count(*) FILTER (WHERE event_type = 'click') FROM ad_event_log) AS a_clk,
         (SELECT sum(cost) FROM mart) AS m_cost,
         (SELECT sum(cost) FROM ad_event_log) AS a_cost,
         (SELECT count(*) FILTER (WHERE conversions > payment_attempts) FROM mart) AS over
)
, v AS (
  SELECT 'key_unique' AS check_name, (SELECT excess FROM k)::BIGINT AS violations
  UNION ALL SELECT 'impressions_total', CASE WHEN m_imp = a_imp THEN 0 ELSE 1 END FROM t
  UNION ALL SELECT 'clicks_total', CASE WHEN m_clk = a_clk THEN 0 ELSE 1 END FROM t
  UNION ALL SELECT 'cost_total', CASE WHEN m_cost IS NOT DISTINCT FROM a_cost THEN 0 ELSE 1 END FROM t
  UNION ALL SELECT 'conversions_within_attempts', over FROM t
)
SELECT check_name, violations = 0 AS passed, violations::BIGINT AS violations FROM v
