-- Published sales equal in every column except the surrogate key.
SELECT location_id, customer_id, product_id, employee_id, purchase_date_id, ship_date_id,
       cost_price, sale_price, payment_method, discount_amount, finance_amount, channel, priority,
       cost_of_repairs, credit_score,
       count(*)::BIGINT AS copies, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id
FROM wh_sales
GROUP BY ALL
HAVING count(*) > 1
