-- Fact rows and distinct keys naming no dimension member, per key role.
SELECT 'location' AS role, count(*)::BIGINT AS orphans, count(DISTINCT location_id)::BIGINT AS orphan_keys
FROM wh_sales f WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_location d WHERE d.location_id = f.location_id)
UNION ALL
SELECT 'customer', count(*), count(DISTINCT customer_id)
FROM wh_sales f WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id)
FROM wh_sales f WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'employee', count(*), count(DISTINCT employee_id)
FROM wh_sales f WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_employee d WHERE d.employee_id = f.employee_id)
UNION ALL
SELECT 'purchase_date', count(*), count(DISTINCT purchase_date_id)
FROM wh_sales f WHERE purchase_date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_calendar d WHERE d.date_id = f.purchase_date_id)
UNION ALL
SELECT 'ship_date', count(*), count(DISTINCT ship_date_id)
FROM wh_sales f WHERE ship_date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_calendar d WHERE d.date_id = f.ship_date_id)
