-- Values far from the median of the same weekday's earlier ones, for one level (needs its flat CTE).
, pairs AS (
  SELECT n.date, n.key, n.metric, n.value, list(p.value) AS history, median(p.value) AS baseline
  FROM flat n JOIN flat p ON p.key = n.key AND p.metric = n.metric AND n.date - p.date IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) >= 4
), spreads AS (
  SELECT *, list_aggregate(list_transform(history, lambda v: abs(v - baseline)), 'median') AS spread FROM pairs
)
SELECT '{level}' AS level, date, key, metric, value, baseline, spread FROM spreads
WHERE abs(value - baseline) > 5 * spread AND abs(value - baseline) >= 0.3 * abs(baseline)
