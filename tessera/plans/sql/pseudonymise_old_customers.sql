-- Rows and customers per table once those without a purchase since July 2022 are pseudonymised.
WITH days AS (
    SELECT customer_contact_number AS number,
           CASE WHEN length(purchase_date) = 10 THEN try_strptime(purchase_date, '%Y-%m-%d')
                ELSE try_strptime(substr(purchase_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS day
    FROM sheet
    UNION ALL
    SELECT customer_contact_number, try_strptime(purchase_date_id::VARCHAR, '%Y%m%d')::DATE
    FROM wh_sales JOIN wh_customer USING (customer_id)
), expired AS (
    SELECT number FROM days WHERE number IS NOT NULL GROUP BY number HAVING max(day) < DATE '2022-07-01'
), held AS (
    SELECT 'sheet' AS table_name, customer_contact_number AS number FROM sheet
    UNION ALL SELECT 'wh_customer', customer_contact_number FROM wh_customer
)
SELECT table_name, count(*) AS total_rows, count(expired.number) AS cleared_rows, count(DISTINCT held.number) AS customers
FROM held LEFT JOIN expired USING (number)
GROUP BY table_name
