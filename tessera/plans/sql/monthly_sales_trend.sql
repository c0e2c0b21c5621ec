-- Sales count and revenue per purchase month of the published warehouse.
SELECT d.year, d.month_number, d.month_name, count(*)::BIGINT AS order_count,
       sum(f.sale_price)::DECIMAL(20,2) AS total_revenue
FROM wh_sales f JOIN wh_calendar d ON d.date_id = f.purchase_date_id
GROUP BY d.year, d.month_number, d.month_name
ORDER BY d.year, d.month_number
