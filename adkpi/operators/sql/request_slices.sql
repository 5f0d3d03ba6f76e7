-- Every saved request's slice of the mart, by brute force (needs the mart CTE).
, bounds AS (SELECT min(date) AS first_day, max(date) AS last_day FROM mart WHERE date IS NOT NULL)
, req AS (
  SELECT r.request_id, r.channel, r.campaign, r.country,
         coalesce(r.start_date, b.first_day) AS eff_start, coalesce(r.end_date, b.last_day) AS eff_end
  FROM insight_requests r CROSS JOIN bounds b
)
, slice AS (
  SELECT q.request_id, m.*
  FROM req q JOIN mart m
    ON m.date BETWEEN q.eff_start AND q.eff_end
   AND (q.channel IS NULL OR q.channel = '(ALL)' OR m.channel = q.channel)
   AND (q.campaign IS NULL OR q.campaign = '(ALL)' OR m.campaign_id = q.campaign)
   AND (q.country IS NULL OR q.country = '(ALL)' OR m.country = q.country)
)
