-- Eight rule counts per typed log.
WITH ad AS (
  SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M') AS ts,
         regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]') AS shape_ok
  FROM ad_event_log
), pay AS (
  SELECT *, try_strptime(payment_time, '%Y-%m-%d %H:%M') AS ts,
         regexp_full_match(payment_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]') AS shape_ok
  FROM payment_log
), ad_counts AS (
  SELECT
    count(*) FILTER (WHERE event_time IS NULL OR date IS NULL OR user_id IS NULL OR campaign_id IS NULL
                     OR channel IS NULL OR country IS NULL OR event_type IS NULL OR cost IS NULL OR device IS NULL) AS missing_required,
    count(*) FILTER (WHERE cost < 0) AS negative_money,
    count(*) FILTER (WHERE length(user_id) > 64 OR length(campaign_id) > 64 OR length(channel) > 32
                     OR length(country) > 8 OR length(event_type) > 16 OR length(device) > 16) AS too_long,
    count(*) FILTER (WHERE event_time IS NOT NULL AND NOT (coalesce(shape_ok, false) AND ts IS NOT NULL)) AS bad_time,
    count(*) FILTER (WHERE shape_ok AND ts IS NOT NULL AND date IS NOT NULL AND ts::DATE <> date) AS time_date_mismatch,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('impression', 'click')) AS unknown_value,
    count(*) FILTER (WHERE event_time = '' OR user_id = '' OR campaign_id = '' OR channel = '' OR country = ''
                     OR event_type = '' OR device = '') AS empty_text
  FROM ad
), pay_counts AS (
  SELECT
    count(*) FILTER (WHERE payment_time IS NULL OR date IS NULL OR user_id IS NULL OR order_id IS NULL
                     OR campaign_id IS NULL OR amount IS NULL OR success_yn IS NULL) AS missing_required,
    count(*) FILTER (WHERE amount < 0) AS negative_money,
    count(*) FILTER (WHERE length(user_id) > 64 OR length(order_id) > 64 OR length(campaign_id) > 64
                     OR length(success_yn) > 1 OR length(fail_reason) > 32) AS too_long,
    count(*) FILTER (WHERE payment_time IS NOT NULL AND NOT (coalesce(shape_ok, false) AND ts IS NOT NULL)) AS bad_time,
    count(*) FILTER (WHERE shape_ok AND ts IS NOT NULL AND date IS NOT NULL AND ts::DATE <> date) AS time_date_mismatch,
    count(*) FILTER (WHERE success_yn IS NOT NULL AND success_yn NOT IN ('Y', 'N')) AS unknown_value,
    count(*) FILTER (WHERE payment_time = '' OR user_id = '' OR order_id = '' OR campaign_id = ''
                     OR success_yn = '' OR fail_reason = '') AS empty_text
  FROM pay
), ad_rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row
  FROM (SELECT count(*) AS n FROM ad_event_log
        GROUP BY event_time, date, user_id, campaign_id, channel, country, event_type, cost, device)
), pay_rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row
  FROM (SELECT count(*) AS n FROM payment_log
        GROUP BY payment_time, date, user_id, order_id, campaign_id, amount, success_yn, fail_reason)
)
SELECT 'ad_event_log' AS log, r.rule AS rule, r.violations::BIGINT AS violations
FROM (SELECT unnest([{'rule': 'missing_required', 'violations': missing_required}, {'rule': 'negative_money', 'violations': negative_money},
                     {'rule': 'too_long', 'violations': too_long}, {'rule': 'bad_time', 'violations': bad_time},
                     {'rule': 'time_date_mismatch', 'violations': time_date_mismatch}, {'rule': 'unknown_value', 'violations': unknown_value},
                     {'rule': 'empty_text', 'violations': empty_text},
                     {'rule': 'repeated_row', 'violations': (SELECT repeated_row FROM ad_rep)}]) AS r FROM ad_counts)
UNION ALL
SELECT 'payment_log', r.rule, r.violations::BIGINT
FROM (SELECT unnest([{'rule': 'missing_required', 'violations': missing_required}, {'rule': 'negative_money', 'violations': negative_money},
                     {'rule': 'too_long', 'violations': too_long}, {'rule': 'bad_time', 'violations': bad_time},
                     {'rule': 'time_date_mismatch', 'violations': time_date_mismatch}, {'rule': 'unknown_value', 'violations': unknown_value},
                     {'rule': 'empty_text', 'violations': empty_text},
                     {'rule': 'repeated_row', 'violations': (SELECT repeated_row FROM pay_rep)}]) AS r FROM pay_counts)
