-- Narrowest segments explaining each revenue drop, each compared with all others (needs the credited CTE).
, cells AS (
  SELECT date, campaign_id, channel, country, sum(revenue) AS revenue FROM credited WHERE date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT d.date, d.revenue AS total, p.revenue AS past, (p.revenue - d.revenue)::DOUBLE / p.revenue::DOUBLE AS fall
  FROM (SELECT date, sum(revenue) AS revenue FROM cells GROUP BY date) d
  JOIN (SELECT date, sum(revenue) AS revenue FROM cells GROUP BY date) p ON p.date + 1 = d.date
  WHERE p.revenue > 0 AND (p.revenue - d.revenue)::DOUBLE / p.revenue::DOUBLE >= 0.1
), pairs AS (
  SELECT d.date, total, past, fall, campaign_id, channel, country,
         CASE WHEN c.date = d.date THEN revenue ELSE 0 END AS now_, CASE WHEN c.date = d.date THEN 0 ELSE revenue END AS before_
  FROM days d JOIN cells c ON c.date = d.date OR c.date + 1 = d.date
), segments AS (
  SELECT date, total, past, fall, campaign_id, channel, country, sum(now_) AS revenue, sum(before_) AS previous,
         grouping(campaign_id) = 0 AS by_campaign, grouping(channel) = 0 AS by_channel, grouping(country) = 0 AS by_country
  FROM pairs GROUP BY date, total, past, fall, CUBE (campaign_id, channel, country)
), explaining AS (
  SELECT * FROM segments WHERE (total - revenue)::DOUBLE >= (1 - fall / 5) * (past - previous)::DOUBLE
)
SELECT date,
       coalesce(nullif(concat_ws('+', CASE WHEN by_campaign THEN 'campaign_id' END, CASE WHEN by_channel THEN 'channel' END,
                                 CASE WHEN by_country THEN 'country' END), ''), 'all') AS dimensions,
       campaign_id, channel, country, revenue::DECIMAL(38,2) AS revenue, previous::DECIMAL(38,2) AS previous
FROM explaining w
WHERE NOT EXISTS (
  SELECT 1 FROM explaining n
  WHERE n.date = w.date
    AND n.by_campaign::INT + n.by_channel::INT + n.by_country::INT > w.by_campaign::INT + w.by_channel::INT + w.by_country::INT
    AND (NOT w.by_campaign OR (n.by_campaign AND n.campaign_id IS NOT DISTINCT FROM w.campaign_id))
    AND (NOT w.by_channel OR (n.by_channel AND n.channel IS NOT DISTINCT FROM w.channel))
    AND (NOT w.by_country OR (n.by_country AND n.country IS NOT DISTINCT FROM w.country)))
