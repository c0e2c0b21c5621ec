-- Null count and exact range of the sheet's nine numeric columns.
WITH long AS (
    SELECT * FROM (
        SELECT shop_age::DECIMAL(20,2) AS shop_age,
               pc_market_price::DECIMAL(20,2) AS pc_market_price,
               total_sales_per_employee::DECIMAL(20,2) AS total_sales_per_employee,
               cost_price::DECIMAL(20,2) AS cost_price,
               sale_price::DECIMAL(20,2) AS sale_price,
               discount_amount::DECIMAL(20,2) AS discount_amount,
               finance_amount::DECIMAL(20,2) AS finance_amount,
               credit_score::DECIMAL(20,2) AS credit_score,
               cost_of_repairs::DECIMAL(20,2) AS cost_of_repairs
        FROM sheet
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        shop_age, pc_market_price, total_sales_per_employee, cost_price, sale_price,
        discount_amount, finance_amount, credit_score, cost_of_repairs
    ))
)
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
       min(v)::DECIMAL(20,2) AS min_value,
       max(v)::DECIMAL(20,2) AS max_value
FROM long
GROUP BY column_name
