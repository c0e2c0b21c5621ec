-- Monthly sales of the sheet's fact by purchase month.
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
SELECT year(p_day)::SMALLINT AS year, month(p_day)::TINYINT AS month_number, monthname(p_day) AS month_name,
       count(*)::BIGINT AS order_count, sum(sale_price)::DECIMAL(20,2) AS total_revenue
FROM fact
GROUP BY 1, 2, 3
ORDER BY 1, 2
