-- Effective period of each request as yyyy-MM-dd text (needs the mart CTE and request_slices).
SELECT request_id, strftime(eff_start, '%Y-%m-%d') AS start_label, strftime(eff_end, '%Y-%m-%d') AS end_label FROM req
