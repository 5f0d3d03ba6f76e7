-- The four screening rules over the logged statements.
WITH s AS (
  SELECT attempt_id, regexp_replace(coalesce(sql, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM sql_attempts
), r AS (
  SELECT attempt_id,
         CASE WHEN NOT starts_with(lower(s), 'select') THEN 'not_select'
              WHEN contains(s, ';') THEN 'semicolon'
              WHEN regexp_matches(s, '(?i)(^|[^\p{L}\p{N}_])(insert|update|delete|drop|alter|create|attach|detach|copy|pragma|call|execute)([^\p{L}\p{N}_]|$)') THEN 'forbidden_keyword'
              WHEN NOT contains(lower(s), 'mart_daily_campaign_kpi') THEN 'table_not_allowed'
         END AS reason
  FROM s
)
SELECT attempt_id, reason IS NULL AS allowed, reason FROM r
