-- Row counts of each Gold table a full refresh builds from the sheet.
WITH silver AS (
    SELECT *,
           CASE WHEN length(purchase_date) = 10 THEN try_strptime(purchase_date, '%Y-%m-%d')
                ELSE try_strptime(substr(purchase_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS p_day,
           CASE WHEN ship_date IS NULL OR trim(ship_date, ' ') IN ('N/A', '') THEN NULL
                WHEN length(ship_date) = 10 THEN try_strptime(ship_date, '%Y-%m-%d')
                ELSE try_strptime(substr(ship_date, 1, 19), '%Y-%m-%d %H:%M:%S')
           END::DATE AS s_day
    FROM sheet
),
fact AS (SELECT * FROM silver WHERE p_day IS NOT NULL)
, bounds AS (SELECT least(min(p_day), min(s_day)) AS lo, greatest(max(p_day), max(s_day)) AS hi FROM silver)
SELECT 'DimLocation' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT continent, country_or_state, province_or_city, shop_name FROM silver))::BIGINT AS total_rows,
       NULL::BIGINT AS null_ship_date_id
UNION ALL SELECT 'DimCustomer', (SELECT count(DISTINCT customer_contact_number) FROM silver), NULL
UNION ALL SELECT 'DimProduct', (SELECT count(*) FROM (SELECT DISTINCT pc_make, pc_model, storage_type, storage_capacity, ram FROM silver)), NULL
UNION ALL SELECT 'DimEmployee', (SELECT count(*) FROM (SELECT DISTINCT sales_person_name, sales_person_department FROM silver)), NULL
UNION ALL SELECT 'DimDate', (SELECT coalesce(max(hi - lo) + 1, 0) FROM bounds), NULL
UNION ALL SELECT 'FactSales', (SELECT count(*) FROM fact), (SELECT count(*) FROM fact WHERE s_day IS NULL)
