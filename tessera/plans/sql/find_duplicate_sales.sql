-- Sales sharing customer, product, purchase day and price.
WITH silver AS (
    SELECT *,
           CASE WHEN length(purchase_date) = 10 THEN try_strptime(purchase_date, '%Y-%m-%d')
                ELSE try_strptime(substr(purchase_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS purchase_day
    FROM sheet
)
SELECT customer_contact_number, pc_make, pc_model, storage_type, storage_capacity, ram,
       purchase_day AS purchase_date, sale_price, count(*)::BIGINT AS row_count
FROM silver
GROUP BY customer_contact_number, pc_make, pc_model, storage_type, storage_capacity, ram,
         purchase_day, sale_price
HAVING count(*) > 1
