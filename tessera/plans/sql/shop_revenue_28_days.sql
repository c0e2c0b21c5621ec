-- Each shop's sales of the 28 days that end with a day on which it sold something.
WITH sales AS (SELECT *, try_strptime(purchase_date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM wh_sales),
days AS (SELECT DISTINCT location_id, purchase_date_id, d FROM sales WHERE d IS NOT NULL)
SELECT location_id, a.purchase_date_id, count(*) AS order_count, sum(sale_price)::DECIMAL(20,2) AS total_revenue,
       (28 - count(DISTINCT b.d))::INT AS quiet_days
FROM days a JOIN sales b USING (location_id)
WHERE b.d BETWEEN a.d - 27 AND a.d
GROUP BY 1, 2
