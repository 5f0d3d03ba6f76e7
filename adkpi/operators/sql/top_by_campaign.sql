-- Top 10 campaign_id values by revenue (needs the mart CTE).
, g AS (
  SELECT campaign_id, coalesce(sum(revenue), 0) AS rev, coalesce(sum(cost), 0)::DOUBLE AS cost,
         coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions
  FROM mart WHERE date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY campaign_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY rev DESC, campaign_id COLLATE "binary" ASC) AS rk FROM g
)
SELECT rk::INTEGER AS rank, campaign_id, rev::DOUBLE AS revenue, cost, clicks, conversions FROM r WHERE rk <= 10
