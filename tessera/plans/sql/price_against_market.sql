-- Each published sale with the latest earlier market price of its product.
WITH silver AS (
    SELECT *,
           CASE WHEN length(purchase_date) = 10 THEN try_strptime(purchase_date, '%Y-%m-%d')
                ELSE try_strptime(substr(purchase_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS p_day
    FROM sheet
),
prices AS (
    SELECT product_id, p_day, strftime(p_day, '%Y%m%d')::INT AS day_id, min(s.pc_market_price) AS price
    FROM silver s JOIN wh_product USING (pc_make, pc_model, storage_type, storage_capacity, ram)
    WHERE p_day IS NOT NULL AND s.pc_market_price IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sale_id, f.product_id, purchase_date_id, sale_price, p_day AS market_date, price AS market_price,
       (sale_price - price)::DECIMAL(11,2) AS price_difference
FROM wh_sales f ASOF LEFT JOIN prices p ON f.product_id = p.product_id AND f.purchase_date_id > p.day_id
