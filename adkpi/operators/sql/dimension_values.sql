-- Sorted distinct channels, campaigns and countries of the mart (needs the mart CTE).
, vals AS (
  SELECT DISTINCT 'channel' AS dimension, channel AS value FROM mart WHERE channel IS NOT NULL
  UNION ALL SELECT DISTINCT 'campaign', campaign_id FROM mart WHERE campaign_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'country', country FROM mart WHERE country IS NOT NULL
)
SELECT dimension, value,
       (row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary"))::INTEGER AS position
FROM vals
