-- Null, blank and N/A counts of the sheet's twenty text columns.
WITH long AS (
    SELECT * FROM (
        SELECT continent, country_or_state, province_or_city, shop_name, pc_make, pc_model,
               storage_type, storage_capacity, ram, customer_name, customer_surname,
               customer_contact_number, customer_email_address, sales_person_name,
               sales_person_department, payment_method, purchase_date, ship_date, channel, priority
        FROM sheet
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        continent, country_or_state, province_or_city, shop_name,
        pc_make, pc_model, storage_type, storage_capacity,
        ram, customer_name, customer_surname, customer_contact_number,
        customer_email_address, sales_person_name, sales_person_department, payment_method,
        purchase_date, ship_date, channel, priority
    ))
)
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE trim(v, ' ') = '')::BIGINT AS blanks,
       count(*) FILTER (WHERE trim(v, ' ') = 'N/A')::BIGINT AS na_tokens
FROM long
GROUP BY column_name
