-- The ten campaigns with the highest ROAS on 2025-10-15 (needs the mart CTE).
, g AS (
  SELECT campaign_id, sum(revenue)::DECIMAL(28,2) AS revenue, sum(cost)::DECIMAL(28,4) AS cost
  FROM mart WHERE date = DATE '2025-10-15' GROUP BY campaign_id
), r AS (
  SELECT *, CASE WHEN cost IS NULL THEN NULL WHEN cost = 0 THEN 0 ELSE revenue::DOUBLE / cost::DOUBLE END AS roas FROM g
), k AS (
  SELECT *, row_number() OVER (ORDER BY roas DESC NULLS LAST, campaign_id COLLATE "binary" ASC NULLS LAST) AS rk FROM r
)
SELECT rk::INTEGER AS rank, campaign_id, revenue, cost, roas FROM k WHERE rk <= 10
