-- Every payment with the user's last click on its campaign, as a CTE named credited.
WITH clicks AS (
  SELECT user_id, campaign_id, try_strptime(event_time, '%Y-%m-%d %H:%M') AS ts, channel, country
  FROM ad_event_log
  WHERE event_type = 'click' AND user_id IS NOT NULL AND campaign_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
), paid AS (
  SELECT row_number() OVER () AS id, *,
         CASE WHEN regexp_full_match(payment_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(payment_time, '%Y-%m-%d %H:%M') END AS ts
  FROM payment_log
), matches AS (
  SELECT p.id, c.channel, c.country,
         row_number() OVER (PARTITION BY p.id ORDER BY c.ts DESC, c.channel NULLS LAST, c.country NULLS LAST) AS place
  FROM paid p JOIN clicks c ON c.user_id = p.user_id AND c.campaign_id = p.campaign_id AND c.ts <= p.ts
), credited AS (
  SELECT p.date, p.campaign_id, m.channel, m.country, m.id IS NOT NULL AS has_click,
         count(*) AS payment_attempts, count(*) FILTER (WHERE success_yn = 'Y') AS conversions,
         coalesce(sum(amount) FILTER (WHERE success_yn = 'Y'), 0)::DECIMAL(22,2) AS revenue
  FROM paid p LEFT JOIN matches m ON m.id = p.id AND m.place = 1
  GROUP BY ALL
)
