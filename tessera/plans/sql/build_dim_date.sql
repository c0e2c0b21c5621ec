-- The gap-free calendar over the sheet's date range.
WITH silver AS (
    SELECT *,
           CASE WHEN length(purchase_date) = 10 THEN try_strptime(purchase_date, '%Y-%m-%d')
                ELSE try_strptime(substr(purchase_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS p_day,
           CASE WHEN ship_date IS NULL OR trim(ship_date, ' ') IN ('N/A', '') THEN NULL
                WHEN length(ship_date) = 10 THEN try_strptime(ship_date, '%Y-%m-%d')
                ELSE try_strptime(substr(ship_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS s_day
    FROM sheet
),
fact AS (SELECT * FROM silver WHERE p_day IS NOT NULL)
, bounds AS (SELECT least(min(p_day), min(s_day)) AS lo, greatest(max(p_day), max(s_day)) AS hi FROM silver),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM bounds WHERE lo IS NOT NULL)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, day(d)::TINYINT AS day_of_month,
       month(d)::TINYINT AS month_number, monthname(d) AS month_name, quarter(d)::TINYINT AS quarter,
       year(d)::SMALLINT AS year, dayname(d) AS weekday_name
FROM days
