-- Each shop's largest number of open sales, counted anew for every day on which a sale was bought.
WITH ever AS (SELECT * FROM wh_sales WHERE ship_date_id IS NULL OR ship_date_id > purchase_date_id),
days AS (SELECT DISTINCT location_id, purchase_date_id AS day FROM ever),
counted AS (
    SELECT d.location_id, d.day, count(*) AS orders, sum(sale_price) AS value
    FROM days d JOIN ever e ON e.location_id = d.location_id AND purchase_date_id <= day AND (ship_date_id IS NULL OR ship_date_id > day)
    GROUP BY 1, 2
)
SELECT location_id, day::INT AS peak_date_id, orders AS open_orders, value::DECIMAL(20,2) AS open_value
FROM counted
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY orders DESC, day) = 1
