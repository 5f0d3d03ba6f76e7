-- Five sums and three rates of the example slice (needs the mart CTE).
, s AS (
  SELECT coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(cost), 0)::DOUBLE AS cost,
         coalesce(sum(conversions), 0)::BIGINT AS conversions
  FROM mart
  WHERE date BETWEEN DATE '2025-09-10' AND DATE '2025-09-24' AND channel = 'search' AND country = 'KR'
)
SELECT impressions, clicks, revenue, cost, conversions,
       CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END AS roas,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN conversions::DOUBLE / clicks ELSE 0 END AS cvr
FROM s
