-- Customers of each first-purchase month who buy again in later months.
WITH sales AS (
  SELECT customer_id, sale_price, purchase_date_id // 100 AS month,
         min(purchase_date_id // 100) OVER (PARTITION BY customer_id) AS cohort_month
  FROM wh_sales
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month::INT AS cohort_month,
       ((month // 100 - cohort_month // 100) * 12 + month % 100 - cohort_month % 100)::INT AS months_since,
       any_value(cohort_size)::BIGINT AS cohort_size, count(DISTINCT customer_id)::BIGINT AS customers,
       count(*)::BIGINT AS order_count, sum(sale_price)::DECIMAL(20,2) AS total_revenue
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
