-- Mart rows and ratios whose six-place rounding reaches 1,000,000 (needs the mart CTE).
, ratios AS (
  SELECT date, campaign_id, channel, country, revenue::DECIMAL(18,2) AS revenue, cost::DECIMAL(18,4) AS cost,
         unnest([{'ratio': 'ctr', 'value': ctr_x}, {'ratio': 'payment_success_rate', 'value': psr_x},
                 {'ratio': 'conversion_rate', 'value': cvr_x}, {'ratio': 'roas', 'value': roas_x}]) AS r
  FROM measures
)
SELECT date, campaign_id, channel, country, r.ratio AS ratio, r.value AS value, revenue, cost
FROM ratios
WHERE abs(r.value) * 1e6 + 0.5 >= 1e12
