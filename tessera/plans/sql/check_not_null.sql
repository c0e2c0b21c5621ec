-- Null counts of the required columns of the published warehouse tables.
SELECT 'wh_location' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL)::BIGINT AS null_rows FROM wh_location
UNION ALL SELECT 'wh_location', 'continent', count(*) FILTER (WHERE continent IS NULL) FROM wh_location
UNION ALL SELECT 'wh_location', 'country_or_state', count(*) FILTER (WHERE country_or_state IS NULL) FROM wh_location
UNION ALL SELECT 'wh_location', 'province_or_city', count(*) FILTER (WHERE province_or_city IS NULL) FROM wh_location
UNION ALL SELECT 'wh_location', 'shop_name', count(*) FILTER (WHERE shop_name IS NULL) FROM wh_location
UNION ALL SELECT 'wh_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM wh_customer
UNION ALL SELECT 'wh_customer', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM wh_customer
UNION ALL SELECT 'wh_customer', 'customer_surname', count(*) FILTER (WHERE customer_surname IS NULL) FROM wh_customer
UNION ALL SELECT 'wh_customer', 'customer_contact_number', count(*) FILTER (WHERE customer_contact_number IS NULL) FROM wh_customer
UNION ALL SELECT 'wh_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM wh_product
UNION ALL SELECT 'wh_product', 'pc_make', count(*) FILTER (WHERE pc_make IS NULL) FROM wh_product
UNION ALL SELECT 'wh_product', 'pc_model', count(*) FILTER (WHERE pc_model IS NULL) FROM wh_product
UNION ALL SELECT 'wh_product', 'storage_type', count(*) FILTER (WHERE storage_type IS NULL) FROM wh_product
UNION ALL SELECT 'wh_product', 'storage_capacity', count(*) FILTER (WHERE storage_capacity IS NULL) FROM wh_product
UNION ALL SELECT 'wh_product', 'ram', count(*) FILTER (WHERE ram IS NULL) FROM wh_product
UNION ALL SELECT 'wh_employee', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM wh_employee
UNION ALL SELECT 'wh_employee', 'sales_person_name', count(*) FILTER (WHERE sales_person_name IS NULL) FROM wh_employee
UNION ALL SELECT 'wh_employee', 'sales_person_department', count(*) FILTER (WHERE sales_person_department IS NULL) FROM wh_employee
UNION ALL SELECT 'wh_calendar', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'day_of_month', count(*) FILTER (WHERE day_of_month IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'month_number', count(*) FILTER (WHERE month_number IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'month_name', count(*) FILTER (WHERE month_name IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'year', count(*) FILTER (WHERE year IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_calendar', 'weekday_name', count(*) FILTER (WHERE weekday_name IS NULL) FROM wh_calendar
UNION ALL SELECT 'wh_sales', 'sale_id', count(*) FILTER (WHERE sale_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'purchase_date_id', count(*) FILTER (WHERE purchase_date_id IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'cost_price', count(*) FILTER (WHERE cost_price IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'sale_price', count(*) FILTER (WHERE sale_price IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'discount_amount', count(*) FILTER (WHERE discount_amount IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'finance_amount', count(*) FILTER (WHERE finance_amount IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'channel', count(*) FILTER (WHERE channel IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'priority', count(*) FILTER (WHERE priority IS NULL) FROM wh_sales
UNION ALL SELECT 'wh_sales', 'cost_of_repairs', count(*) FILTER (WHERE cost_of_repairs IS NULL) FROM wh_sales
