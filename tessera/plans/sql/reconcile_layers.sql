-- Rows and unshipped sales per layer, flagged where they differ from Bronze.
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
, layers AS (
    SELECT 'bronze' AS layer, count(*)::BIGINT AS total_rows,
           count(*) FILTER (WHERE ship_date IS NULL OR trim(ship_date, ' ') IN ('N/A', ''))::BIGINT AS unshipped
    FROM sheet
    UNION ALL SELECT 'silver', count(*), count(*) FILTER (WHERE s_day IS NULL) FROM silver
    UNION ALL SELECT 'fact', count(*), count(*) FILTER (WHERE s_day IS NULL) FROM fact
)
SELECT l.layer, l.total_rows, l.unshipped,
       (l.total_rows = b.total_rows AND l.unshipped = b.unshipped) AS ok
FROM layers l, (SELECT total_rows, unshipped FROM layers WHERE layer = 'bronze') b
