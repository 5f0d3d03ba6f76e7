-- Each payment campaign-day once, with whether ads ran that campaign-day.
SELECT p.date, p.campaign_id,
       count(*)::BIGINT AS payment_attempts,
       (count(*) FILTER (WHERE p.success_yn = 'Y'))::BIGINT AS conversions,
       coalesce(sum(CASE WHEN p.success_yn = 'Y' THEN coalesce(p.amount, 0) END), 0)::DECIMAL(22,2) AS revenue,
       (count(*) FILTER (WHERE p.success_yn = 'Y'))::DOUBLE / count(*)::DOUBLE AS payment_success_rate,
       bool_or(a.date IS NOT NULL) AS has_ad_rows
FROM payment_log p
LEFT JOIN (SELECT DISTINCT date, campaign_id FROM ad_event_log
           WHERE date IS NOT NULL AND campaign_id IS NOT NULL) a
  ON p.date = a.date AND p.campaign_id = a.campaign_id
GROUP BY p.date, p.campaign_id
