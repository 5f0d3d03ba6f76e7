-- Whether the mart and the example slice have rows (needs the mart CTE).
SELECT count(*) > 0 AS mart_has_rows,
       count(*) FILTER (WHERE date BETWEEN DATE '2025-09-10' AND DATE '2025-09-24'
                        AND channel = 'search' AND country = 'KR') > 0 AS slice_has_rows
FROM mart
