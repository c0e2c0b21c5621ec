-- Mean whole days from purchase to ship over the sheet's shipped sales.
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
SELECT CASE WHEN count(*) > 0 THEN trunc(sum(s_day - p_day)::DOUBLE / count(*))::INT END AS avg_days_to_ship
FROM fact
WHERE s_day IS NOT NULL
