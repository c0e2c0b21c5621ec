-- Values with leading or trailing spaces per descriptive text column.
WITH long AS (
    SELECT * FROM (
        SELECT continent, country_or_state, province_or_city, shop_name, pc_make, pc_model,
               storage_type, storage_capacity, ram, customer_name, customer_surname,
               customer_contact_number, customer_email_address, sales_person_name,
               sales_person_department, payment_method, channel, priority
        FROM sheet
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        continent, country_or_state, province_or_city, shop_name,
        pc_make, pc_model, storage_type, storage_capacity,
        ram, customer_name, customer_surname, customer_contact_number,
        customer_email_address, sales_person_name, sales_person_department, payment_method,
        channel, priority
    ))
)
SELECT column_name, count(*) FILTER (WHERE v <> trim(v, ' '))::BIGINT AS row_count
FROM long
GROUP BY column_name
