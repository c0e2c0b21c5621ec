-- Repeated surrogate and natural key values in the published warehouse tables.
SELECT 'wh_location' AS table_name, 'location_id' AS key_name, location_id::VARCHAR AS key_value, count(*)::BIGINT AS row_count
FROM wh_location WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_location', 'continent,country_or_state,province_or_city,shop_name',
       concat_ws(' | ', continent, country_or_state, province_or_city, shop_name), count(*)
FROM wh_location
WHERE continent IS NOT NULL AND country_or_state IS NOT NULL AND province_or_city IS NOT NULL AND shop_name IS NOT NULL
GROUP BY continent, country_or_state, province_or_city, shop_name HAVING count(*) > 1
UNION ALL
SELECT 'wh_customer', 'customer_id', customer_id::VARCHAR, count(*)
FROM wh_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_customer', 'customer_contact_number', customer_contact_number, count(*)
FROM wh_customer WHERE customer_contact_number IS NOT NULL GROUP BY customer_contact_number HAVING count(*) > 1
UNION ALL
SELECT 'wh_product', 'product_id', product_id::VARCHAR, count(*)
FROM wh_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_product', 'pc_make,pc_model,storage_type,storage_capacity,ram',
       concat_ws(' | ', pc_make, pc_model, storage_type, storage_capacity, ram), count(*)
FROM wh_product
WHERE pc_make IS NOT NULL AND pc_model IS NOT NULL AND storage_type IS NOT NULL AND storage_capacity IS NOT NULL AND ram IS NOT NULL
GROUP BY pc_make, pc_model, storage_type, storage_capacity, ram HAVING count(*) > 1
UNION ALL
SELECT 'wh_employee', 'employee_id', employee_id::VARCHAR, count(*)
FROM wh_employee WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_employee', 'sales_person_name,sales_person_department',
       concat_ws(' | ', sales_person_name, sales_person_department), count(*)
FROM wh_employee WHERE sales_person_name IS NOT NULL AND sales_person_department IS NOT NULL
GROUP BY sales_person_name, sales_person_department HAVING count(*) > 1
UNION ALL
SELECT 'wh_calendar', 'date_id', date_id::VARCHAR, count(*)
FROM wh_calendar WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_sales', 'sale_id', sale_id::VARCHAR, count(*)
FROM wh_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
