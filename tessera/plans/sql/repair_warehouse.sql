-- Sales that remain once duplicated shops are merged, repeats removed and orphans set aside.
WITH shops AS (
  SELECT location_id, min(location_id) OVER (
           PARTITION BY lower(rtrim(continent, ' ')), lower(rtrim(country_or_state, ' ')),
                        lower(rtrim(province_or_city, ' ')), lower(rtrim(shop_name, ' '))) AS kept_id
  FROM wh_location
), moved AS (
  SELECT s.* REPLACE (coalesce(k.kept_id, s.location_id) AS location_id)
  FROM wh_sales s LEFT JOIN shops k ON k.location_id = s.location_id
), single AS (
  SELECT min(sale_id) AS sale_id, * EXCLUDE (sale_id) FROM moved GROUP BY ALL
)
SELECT * FROM single
WHERE location_id IN (SELECT location_id FROM wh_location)
  AND customer_id IN (SELECT customer_id FROM wh_customer)
  AND product_id IN (SELECT product_id FROM wh_product)
  AND employee_id IN (SELECT employee_id FROM wh_employee)
  AND try_strptime(purchase_date_id::VARCHAR, '%Y%m%d') IS NOT NULL
  AND (ship_date_id IS NULL OR try_strptime(ship_date_id::VARCHAR, '%Y%m%d') IS NOT NULL)
