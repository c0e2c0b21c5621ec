-- Value frequencies of the low-cardinality descriptive columns, NULL included.
WITH long AS (
    SELECT * FROM (
        SELECT continent, country_or_state, pc_make, storage_type, storage_capacity, ram,
               sales_person_department, payment_method, channel, priority
        FROM sheet
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        continent, country_or_state, pc_make, storage_type,
        storage_capacity, ram, sales_person_department, payment_method,
        channel, priority
    ))
)
SELECT column_name, value, count(*)::BIGINT AS row_count
FROM long
GROUP BY column_name, value
