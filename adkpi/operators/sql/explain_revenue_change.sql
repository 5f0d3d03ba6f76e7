-- Effects of five factors on the day's revenue change (needs the changes by date).
, factors AS (
  SELECT date, impressions AS i, clicks AS c, payment_attempts AS a, conversions AS s, revenue AS r FROM wide
), pairs AS (
  SELECT n.date, n.r AS revenue, p.r AS previous, n.r - p.r AS change,
         CASE WHEN least(n.i, n.c, n.a, n.s, n.r, p.i, p.c, p.a, p.s, p.r) > 0 THEN
           [n.i / p.i, (n.c / n.i) / (p.c / p.i), (n.a / n.c) / (p.a / p.c), (n.s / n.a) / (p.s / p.a), (n.r / n.s) / (p.r / p.s)]
         END AS growth
  FROM factors n JOIN factors p ON p.date + 1 = n.date
), effects AS (
  SELECT date, revenue, previous, change,
         list_transform(growth, lambda g: ln(g) * CASE WHEN change = 0 THEN revenue ELSE change / ln(revenue / previous) END) AS e
  FROM pairs
)
SELECT date, revenue, previous, change, e[1] AS impressions_effect, e[2] AS ctr_effect, e[3] AS attempt_rate_effect,
       e[4] AS payment_success_rate_effect, e[5] AS order_value_effect,
       CASE WHEN change <> 0 AND e IS NOT NULL THEN
         ['impressions', 'ctr', 'attempt_rate', 'payment_success_rate', 'order_value'][
           list_position(e, CASE WHEN change > 0 THEN list_max(e) ELSE list_min(e) END)] END AS main_factor
FROM effects
