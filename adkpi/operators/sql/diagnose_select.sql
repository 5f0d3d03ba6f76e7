-- Rule-based causes from the day-over-day changes (needs a changes CTE).
, piv AS (
  SELECT date, key,
         max(change) FILTER (WHERE metric = 'revenue') AS revenue_change,
         max(change) FILTER (WHERE metric = 'ctr') AS ctr_change,
         max(change) FILTER (WHERE metric = 'conversion_rate') AS conversion_rate_change,
         max(change) FILTER (WHERE metric = 'payment_success_rate') AS payment_success_rate_change,
         max(change) FILTER (WHERE metric = 'cost') AS cost_change,
         max(change) FILTER (WHERE metric = 'roas') AS roas_change
  FROM changes GROUP BY date, key
), fired AS (
  SELECT *, 'payment_failure' AS pattern FROM piv
   WHERE revenue_change <= -0.3 AND ctr_change BETWEEN -0.1 AND 0.1 AND payment_success_rate_change <= -0.1
  UNION ALL SELECT *, 'weak_conversion' FROM piv WHERE ctr_change >= -0.1 AND conversion_rate_change <= -0.3
  UNION ALL SELECT *, 'cost_inefficiency' FROM piv WHERE cost_change >= 0.1 AND roas_change <= -0.3
)
