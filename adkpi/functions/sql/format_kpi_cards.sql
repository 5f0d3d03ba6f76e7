-- The headline cards as display text (needs the mart CTE).
, s AS (
  SELECT coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(cost), 0)::DOUBLE AS cost
  FROM mart WHERE date IS NOT NULL
)
SELECT format('{:,d}', impressions) AS impressions, format('{:,d}', clicks) AS clicks,
       format('{:,.2f}', revenue) AS revenue, format('{:,.4f}', cost) AS cost,
       format('{:,.2f}', CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END) AS roas
FROM s
