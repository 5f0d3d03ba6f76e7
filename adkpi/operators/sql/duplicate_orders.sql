-- Order ids on two or more payment rows.
WITH per_order AS (
  SELECT order_id, count(*)::BIGINT AS rows,
         (count(*) FILTER (WHERE success_yn = 'Y'))::BIGINT AS successes,
         coalesce(sum(CASE WHEN success_yn = 'Y' THEN coalesce(amount, 0) END), 0)::DECIMAL(22,2) AS success_amount
  FROM payment_log WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
), distinct_rows AS (
  SELECT order_id, count(*)::BIGINT AS distinct_rows
  FROM (SELECT DISTINCT * FROM payment_log WHERE order_id IS NOT NULL) GROUP BY order_id
)
SELECT p.order_id, p.rows, d.distinct_rows, p.successes, p.success_amount
FROM per_order p JOIN distinct_rows d ON p.order_id = d.order_id
