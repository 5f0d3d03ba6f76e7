-- Sessions per user, campaign and date split at gaps over 30 minutes.
WITH ev AS (
  SELECT user_id, campaign_id, date, event_type, cost,
         try_strptime(event_time, '%Y-%m-%d %H:%M') AS ts
  FROM ad_event_log
  WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
), ok AS (SELECT * FROM ev WHERE ts IS NOT NULL)
, marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM ok WINDOW w AS (PARTITION BY user_id, campaign_id, date ORDER BY ts)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id, campaign_id, date ORDER BY ts
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT user_id, campaign_id, date, min(ts) AS session_start, max(ts) AS session_end,
       count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE event_type = 'impression'))::BIGINT AS impressions,
       (count(*) FILTER (WHERE event_type = 'click'))::BIGINT AS clicks,
       sum(cost)::DECIMAL(22,4) AS cost
FROM numbered GROUP BY user_id, campaign_id, date, sid
