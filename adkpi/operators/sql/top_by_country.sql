-- Top 10 country values by revenue (needs the mart CTE).
, g AS (
  SELECT country, coalesce(sum(revenue), 0) AS rev, coalesce(sum(cost), 0)::DOUBLE AS cost,
         coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions
  FROM mart WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' AND country IS NOT NULL GROUP BY country
), r AS (
  SELECT *, row_number() OVER (ORDER BY rev DESC, country COLLATE "binary" ASC) AS rk FROM g
)
SELECT rk::INTEGER AS rank, country, rev::DOUBLE AS revenue, cost, clicks, conversions FROM r WHERE rk <= 10
