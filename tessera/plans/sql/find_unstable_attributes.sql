-- Natural keys whose per-sale attribute takes several values.
WITH loc AS (
    SELECT continent, country_or_state, province_or_city, shop_name, shop_age AS v
    FROM sheet
    WHERE continent IS NOT NULL AND country_or_state IS NOT NULL
      AND province_or_city IS NOT NULL AND shop_name IS NOT NULL AND shop_age IS NOT NULL
),
prod AS (
    SELECT pc_make, pc_model, storage_type, storage_capacity, ram, pc_market_price AS v
    FROM sheet
    WHERE pc_make IS NOT NULL AND pc_model IS NOT NULL AND storage_type IS NOT NULL
      AND storage_capacity IS NOT NULL AND ram IS NOT NULL AND pc_market_price IS NOT NULL
),
emp AS (
    SELECT sales_person_name, sales_person_department, total_sales_per_employee AS v
    FROM sheet
    WHERE sales_person_name IS NOT NULL AND sales_person_department IS NOT NULL
      AND total_sales_per_employee IS NOT NULL
)
SELECT 'location' AS entity,
       concat_ws(' | ', continent, country_or_state, province_or_city, shop_name) AS natural_key,
       count(DISTINCT v)::BIGINT AS variants, min(v)::DECIMAL(20,2) AS min_value,
       max(v)::DECIMAL(20,2) AS max_value
FROM loc GROUP BY continent, country_or_state, province_or_city, shop_name
HAVING count(DISTINCT v) > 1
UNION ALL
SELECT 'product',
       concat_ws(' | ', pc_make, pc_model, storage_type, storage_capacity, ram),
       count(DISTINCT v)::BIGINT, min(v)::DECIMAL(20,2), max(v)::DECIMAL(20,2)
FROM prod GROUP BY pc_make, pc_model, storage_type, storage_capacity, ram
HAVING count(DISTINCT v) > 1
UNION ALL
SELECT 'employee',
       concat_ws(' | ', sales_person_name, sales_person_department),
       count(DISTINCT v)::BIGINT, min(v)::DECIMAL(20,2), max(v)::DECIMAL(20,2)
FROM emp GROUP BY sales_person_name, sales_person_department
HAVING count(DISTINCT v) > 1
