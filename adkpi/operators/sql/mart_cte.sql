-- The lenient KPI mart as a CTE named mart (every column but updated_at).
-- Reference statement for tests; prefix of the statements that read the mart.
WITH ad_daily AS (
  SELECT date, campaign_id, channel, country,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         sum(cost) AS cost
  FROM ad_event_log
  GROUP BY date, campaign_id, channel, country
), pay_daily AS (
  SELECT date, campaign_id,
         count(*) AS payment_attempts,
         count(*) FILTER (WHERE success_yn = 'Y') AS conversions,
         coalesce(sum(CASE WHEN success_yn = 'Y' THEN coalesce(amount, 0) END), 0) AS revenue
  FROM payment_log
  GROUP BY date, campaign_id
), measures AS (
  SELECT a.date, a.campaign_id, a.channel, a.country, a.impressions, a.clicks,
         coalesce(p.payment_attempts, 0) AS payment_attempts,
         coalesce(p.conversions, 0) AS conversions,
         coalesce(p.revenue, 0) AS revenue,
         a.cost,
         CASE WHEN a.impressions > 0 THEN a.clicks::DOUBLE / a.impressions::DOUBLE ELSE 0 END AS ctr_x,
         CASE WHEN coalesce(p.payment_attempts, 0) > 0 THEN p.conversions::DOUBLE / p.payment_attempts::DOUBLE ELSE 0 END AS psr_x,
         CASE WHEN a.clicks > 0 THEN coalesce(p.conversions, 0)::DOUBLE / a.clicks::DOUBLE ELSE 0 END AS cvr_x,
         CASE WHEN a.cost > 0 THEN coalesce(p.revenue, 0)::DOUBLE / a.cost::DOUBLE ELSE 0 END AS roas_x
  FROM ad_daily a LEFT JOIN pay_daily p ON a.date = p.date AND a.campaign_id = p.campaign_id
), mart AS (
  SELECT date, campaign_id, channel, country,
         impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
         CASE WHEN abs(ctr_x) * 1e6 + 0.5 >= 1e12 THEN NULL
              ELSE (sign(ctr_x) * floor(abs(ctr_x) * 1e6 + 0.5))::DECIMAL(18,0) * 0.000001 END::DECIMAL(12,6) AS ctr,
         payment_attempts::BIGINT AS payment_attempts, conversions::BIGINT AS conversions,
         CASE WHEN abs(psr_x) * 1e6 + 0.5 >= 1e12 THEN NULL
              ELSE (sign(psr_x) * floor(abs(psr_x) * 1e6 + 0.5))::DECIMAL(18,0) * 0.000001 END::DECIMAL(12,6) AS payment_success_rate,
         revenue::DECIMAL(18,2) AS revenue, cost::DECIMAL(18,4) AS cost,
         CASE WHEN abs(cvr_x) * 1e6 + 0.5 >= 1e12 THEN NULL
              ELSE (sign(cvr_x) * floor(abs(cvr_x) * 1e6 + 0.5))::DECIMAL(18,0) * 0.000001 END::DECIMAL(12,6) AS conversion_rate,
         CASE WHEN abs(roas_x) * 1e6 + 0.5 >= 1e12 THEN NULL
              ELSE (sign(roas_x) * floor(abs(roas_x) * 1e6 + 0.5))::DECIMAL(18,0) * 0.000001 END::DECIMAL(12,6) AS roas
  FROM measures
)
