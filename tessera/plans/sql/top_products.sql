-- The ten product groups (storage types merged) with the highest revenue.
SELECT p.pc_make, p.pc_model, p.storage_capacity, p.ram, count(*)::BIGINT AS units_sold,
       sum(f.sale_price)::DECIMAL(20,2) AS total_revenue
FROM wh_sales f JOIN wh_product p ON p.product_id = f.product_id
GROUP BY p.pc_make, p.pc_model, p.storage_capacity, p.ram
ORDER BY total_revenue DESC, p.pc_make, p.pc_model, p.storage_capacity, p.ram
LIMIT 10
