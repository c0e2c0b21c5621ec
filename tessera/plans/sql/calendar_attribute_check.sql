-- Calendar rows whose stored attributes disagree with the day that their key names.
WITH days AS (SELECT *, TRY_STRPTIME(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM wh_calendar),
pairs AS (
    SELECT date_id, 'date_id' AS column_name, date_id::VARCHAR AS stored, NULL AS expected, true AS wrong FROM days WHERE d IS NULL
    UNION ALL SELECT date_id, 'full_date', full_date::VARCHAR, d::VARCHAR, full_date::VARCHAR IS DISTINCT FROM d::VARCHAR FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'day_of_month', day_of_month::VARCHAR, day(d)::VARCHAR, day_of_month::VARCHAR IS DISTINCT FROM day(d)::VARCHAR FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'month_number', month_number::VARCHAR, month(d)::VARCHAR, month_number::VARCHAR IS DISTINCT FROM month(d)::VARCHAR FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'month_name', month_name, monthname(d), month_name IS DISTINCT FROM monthname(d) FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'quarter', quarter::VARCHAR, quarter(d)::VARCHAR, quarter::VARCHAR IS DISTINCT FROM quarter(d)::VARCHAR FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'year', year::VARCHAR, year(d)::VARCHAR, year::VARCHAR IS DISTINCT FROM year(d)::VARCHAR FROM days WHERE d IS NOT NULL
    UNION ALL SELECT date_id, 'weekday_name', weekday_name, dayname(d), weekday_name IS DISTINCT FROM dayname(d) FROM days WHERE d IS NOT NULL
)
SELECT date_id, column_name, stored, expected FROM pairs WHERE wrong
