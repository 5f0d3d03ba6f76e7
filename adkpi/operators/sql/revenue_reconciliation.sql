-- Per date: log revenue, mart revenue, orphan revenue and fan-out excess (needs the mart CTE).
, log_rev AS (
  SELECT date, sum(CASE WHEN success_yn = 'Y' THEN coalesce(amount, 0) ELSE 0 END) AS log_revenue
  FROM payment_log WHERE date IS NOT NULL GROUP BY date
), orphan AS (
  SELECT p.date, sum(CASE WHEN p.success_yn = 'Y' THEN coalesce(p.amount, 0) ELSE 0 END) AS orphan_revenue
  FROM payment_log p
  WHERE p.date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ad_event_log a WHERE a.date = p.date AND a.campaign_id = p.campaign_id)
  GROUP BY p.date
), mart_rev AS (
  SELECT date, sum(revenue) AS mart_revenue FROM mart WHERE date IS NOT NULL GROUP BY date
), days AS (SELECT date FROM log_rev UNION SELECT date FROM mart_rev)
SELECT d.date,
       coalesce(l.log_revenue, 0)::DECIMAL(38,2) AS log_revenue,
       coalesce(m.mart_revenue, 0)::DECIMAL(38,2) AS mart_revenue,
       coalesce(o.orphan_revenue, 0)::DECIMAL(38,2) AS orphan_revenue,
       (coalesce(m.mart_revenue, 0) - (coalesce(l.log_revenue, 0) - coalesce(o.orphan_revenue, 0)))::DECIMAL(38,2) AS fanout_excess
FROM days d LEFT JOIN log_rev l ON l.date = d.date LEFT JOIN mart_rev m ON m.date = d.date
LEFT JOIN orphan o ON o.date = d.date
