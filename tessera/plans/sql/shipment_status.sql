-- Shipped against not yet shipped sales of the published warehouse.
SELECT CASE WHEN ship_date_id IS NULL THEN 'Not Yet Shipped' ELSE 'Shipped' END AS shipment_status,
       count(*)::BIGINT AS order_count, sum(sale_price)::DECIMAL(20,2) AS total_revenue
FROM wh_sales
GROUP BY 1
