-- Daily trend of campaign C0000001 (needs the mart CTE).
, s AS (
  SELECT date, coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(cost), 0)::DOUBLE AS cost,
         sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
  FROM mart WHERE campaign_id = 'C0000001' AND date IS NOT NULL GROUP BY date
)
SELECT date, revenue, cost, impressions, clicks, conversions,
       CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END AS roas,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN conversions::DOUBLE / clicks ELSE 0 END AS cvr
FROM s
