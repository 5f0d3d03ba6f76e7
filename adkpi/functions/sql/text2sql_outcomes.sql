-- How each question fared over its logged attempts.
WITH s AS (
  SELECT question_id, attempt, error_msg,
         regexp_replace(coalesce(sql, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM sql_attempts
), v AS (
  SELECT question_id, attempt, error_msg,
         NOT (NOT starts_with(lower(s), 'select') OR contains(s, ';')
              OR regexp_matches(s, '(?i)(^|[^\p{L}\p{N}_])(insert|update|delete|drop|alter|create|attach|detach|copy|pragma|call|execute)([^\p{L}\p{N}_]|$)')
              OR NOT contains(lower(s), 'mart_daily_campaign_kpi')) AS allowed
  FROM s
), q AS (
  SELECT question_id, count(*)::BIGINT AS attempts,
         (min(attempt) FILTER (WHERE allowed AND error_msg IS NULL))::INTEGER AS answered_on,
         count(*) FILTER (WHERE allowed) AS n_allowed
  FROM v GROUP BY question_id
)
SELECT question_id, attempts, answered_on,
       CASE WHEN answered_on IS NOT NULL THEN 'answered' WHEN n_allowed = 0 THEN 'refused' ELSE 'failed' END AS outcome
FROM q
