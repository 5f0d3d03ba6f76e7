-- Failure reasons of the campaign-days diagnosed as payment failures (needs the fired CTE).
, failed AS (
  SELECT date, campaign_id, fail_reason, count(*) AS n
  FROM payment_log WHERE success_yn IS DISTINCT FROM 'Y' GROUP BY ALL
)
SELECT f.date, f.key AS campaign_id, r.fail_reason,
       coalesce(sum(r.n) FILTER (WHERE r.date = f.date), 0)::BIGINT AS failures,
       coalesce(sum(r.n) FILTER (WHERE r.date < f.date), 0)::BIGINT AS previous_failures,
       (coalesce(sum(r.n) FILTER (WHERE r.date = f.date), 0) - coalesce(sum(r.n) FILTER (WHERE r.date < f.date), 0))::BIGINT AS increase
FROM fired f JOIN failed r ON r.campaign_id = f.key AND r.date BETWEEN f.date - 1 AND f.date
WHERE f.pattern = 'payment_failure'
GROUP BY f.date, f.key, r.fail_reason
