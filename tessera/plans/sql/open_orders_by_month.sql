-- Sales bought by the end of each calendar month and shipped later or not at all.
WITH months AS (SELECT DISTINCT year, month_number, year::INT * 100 + month_number AS month FROM wh_calendar)
SELECT m.year, m.month_number, count(s.sale_id)::BIGINT AS open_orders,
       coalesce(sum(s.sale_price), 0)::DECIMAL(20,2) AS open_value,
       min(s.purchase_date_id) AS oldest_purchase_date_id
FROM months m LEFT JOIN wh_sales s
  ON s.purchase_date_id // 100 <= m.month AND (s.ship_date_id IS NULL OR s.ship_date_id // 100 > m.month)
GROUP BY m.year, m.month_number
