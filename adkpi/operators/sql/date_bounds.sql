-- First and last date of the unfiltered mart (needs the mart CTE).
SELECT min(date) AS min_date, max(date) AS max_date FROM mart
