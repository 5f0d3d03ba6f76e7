-- Rows and money per log and date, straight from the logs.
SELECT 'ad_event_log' AS log, date, count(*)::BIGINT AS rows, sum(cost)::DECIMAL(38,4) AS money
FROM ad_event_log GROUP BY date
UNION ALL
SELECT 'payment_log', date, count(*)::BIGINT, sum(amount)::DECIMAL(38,4) FROM payment_log GROUP BY date
