-- Sales totals for every pair of a place level and a time level.
SELECT l.continent, l.country_or_state, l.province_or_city, d.year, d.quarter, d.month_number,
       count(*)::BIGINT AS order_count, sum(f.sale_price)::DECIMAL(20,2) AS total_revenue,
       sum(f.cost_price)::DECIMAL(20,2) AS total_cost, count(DISTINCT f.customer_id)::BIGINT AS customers
FROM wh_sales f JOIN wh_location l USING (location_id) JOIN wh_calendar d ON d.date_id = f.purchase_date_id
GROUP BY ROLLUP (l.continent, l.country_or_state, l.province_or_city), ROLLUP (d.year, d.quarter, d.month_number)
HAVING count(*) > 0
