-- Published sales whose key names no member, one row per sale and role.
SELECT sale_id, 'location' AS role, location_id::BIGINT AS missing_key
FROM wh_sales f WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_location d WHERE d.location_id = f.location_id)
UNION ALL
SELECT sale_id, 'customer', customer_id::BIGINT
FROM wh_sales f WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT sale_id, 'product', product_id::BIGINT
FROM wh_sales f WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT sale_id, 'employee', employee_id::BIGINT
FROM wh_sales f WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_employee d WHERE d.employee_id = f.employee_id)
UNION ALL
SELECT sale_id, 'purchase_date', purchase_date_id::BIGINT
FROM wh_sales f WHERE purchase_date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_calendar d WHERE d.date_id = f.purchase_date_id)
UNION ALL
SELECT sale_id, 'ship_date', ship_date_id::BIGINT
FROM wh_sales f WHERE ship_date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_calendar d WHERE d.date_id = f.ship_date_id)
