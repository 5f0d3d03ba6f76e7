-- Headline cards of every request's slice (needs the mart CTE and request_slices).
, s AS (
  SELECT request_id, sum(impressions) AS impressions, sum(clicks) AS clicks,
         coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(cost), 0)::DOUBLE AS cost
  FROM slice GROUP BY request_id
)
SELECT q.request_id, coalesce(s.impressions, 0)::BIGINT AS impressions, coalesce(s.clicks, 0)::BIGINT AS clicks,
       coalesce(s.revenue, 0)::DOUBLE AS revenue, coalesce(s.cost, 0)::DOUBLE AS cost,
       CASE WHEN coalesce(s.cost, 0) > 0 THEN s.revenue / s.cost ELSE 0 END AS roas
FROM req q LEFT JOIN s ON q.request_id = s.request_id
