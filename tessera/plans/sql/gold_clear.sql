-- Rows that clearing the warehouse removes, and the keys that follow.
SELECT 'wh_location' AS table_name, count(*) AS removed_rows, 0 AS total_rows, 1 AS next_key FROM wh_location
UNION ALL SELECT 'wh_customer', count(*), 0, 1 FROM wh_customer
UNION ALL SELECT 'wh_product', count(*), 0, 1 FROM wh_product
UNION ALL SELECT 'wh_employee', count(*), 0, 1 FROM wh_employee
UNION ALL SELECT 'wh_calendar', count(*), 0, NULL FROM wh_calendar
UNION ALL SELECT 'wh_sales', count(*), 0, 1 FROM wh_sales
