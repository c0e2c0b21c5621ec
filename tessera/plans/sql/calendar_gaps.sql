-- Runs of missing days inside the published calendar's range, by the days its keys name.
WITH days AS (SELECT DISTINCT TRY_STRPTIME(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM wh_calendar WHERE TRY_STRPTIME(date_id::VARCHAR, '%Y%m%d')::DATE IS NOT NULL),
steps AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev_day FROM days)
SELECT (prev_day + 1)::DATE AS gap_start, (d - 1)::DATE AS gap_end, (d - prev_day - 1)::INT AS days
FROM steps
WHERE d - prev_day > 1
