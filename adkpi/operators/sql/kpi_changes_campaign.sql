-- Day-over-day changes of ten KPIs per campaign, payments once per campaign-day (needs the mart CTE).
, daily AS (
  SELECT date, campaign_id AS key, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(coalesce(cost, 0)) AS cost,
         max(payment_attempts) AS payment_attempts, max(conversions) AS conversions, max(revenue) AS revenue
  FROM mart WHERE date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY date, campaign_id
), wide AS (
  SELECT date, key, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks, cost::DOUBLE AS cost,
         payment_attempts::DOUBLE AS payment_attempts, conversions::DOUBLE AS conversions, revenue::DOUBLE AS revenue
  FROM daily
), metrics AS (
  SELECT date, key, unnest([
    {'metric': 'impressions', 'value': impressions}, {'metric': 'clicks', 'value': clicks},
    {'metric': 'cost', 'value': cost}, {'metric': 'payment_attempts', 'value': payment_attempts},
    {'metric': 'conversions', 'value': conversions}, {'metric': 'revenue', 'value': revenue},
    {'metric': 'ctr', 'value': CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END},
    {'metric': 'conversion_rate', 'value': CASE WHEN clicks > 0 THEN conversions / clicks ELSE 0 END},
    {'metric': 'payment_success_rate', 'value': CASE WHEN payment_attempts > 0 THEN conversions / payment_attempts ELSE 0 END},
    {'metric': 'roas', 'value': CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END}]) AS m
  FROM wide
), flat AS (
  SELECT date, key, m.metric AS metric, m.value AS value FROM metrics
), changes AS (
  SELECT c.date, c.key, c.metric, c.value, p.value AS previous,
         CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL ELSE (c.value - p.value) / abs(p.value) END AS change
  FROM flat c LEFT JOIN flat p ON p.key = c.key AND p.metric = c.metric AND p.date + 1 = c.date
)
