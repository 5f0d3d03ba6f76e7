-- Payment campaign-days with no ad row of the same non-NULL date and campaign.
WITH pay AS (
  SELECT date, campaign_id, count(*)::BIGINT AS payment_attempts,
         (count(*) FILTER (WHERE success_yn = 'Y'))::BIGINT AS conversions,
         coalesce(sum(CASE WHEN success_yn = 'Y' THEN coalesce(amount, 0) END), 0)::DECIMAL(22,2) AS revenue
  FROM payment_log GROUP BY date, campaign_id
)
SELECT * FROM pay p
WHERE NOT EXISTS (SELECT 1 FROM ad_event_log a WHERE a.date = p.date AND a.campaign_id = p.campaign_id)
