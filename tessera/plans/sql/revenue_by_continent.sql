-- Sales count, revenue and average sale value per continent of the published warehouse.
SELECT l.continent,
       (((sum(f.sale_price) * 1000000)::HUGEINT * 2 + count(*)) // (2 * count(*)))::DECIMAL(38,0)
           * 0.000001 AS avg_order_value,
       count(*)::BIGINT AS order_count,
       sum(f.sale_price)::DECIMAL(20,2) AS total_revenue
FROM wh_sales f JOIN wh_location l ON l.location_id = f.location_id
GROUP BY l.continent
ORDER BY total_revenue DESC
