-- Values longer than their declared staging width.
WITH widths(column_name, max_length) AS (
    VALUES ('continent', 50), ('country_or_state', 100), ('province_or_city', 100),
           ('shop_name', 150), ('pc_make', 50), ('pc_model', 100), ('storage_type', 20),
           ('storage_capacity', 20), ('ram', 20), ('customer_name', 100),
           ('customer_surname', 100), ('customer_contact_number', 50),
           ('customer_email_address', 200), ('sales_person_name', 100),
           ('sales_person_department', 100), ('payment_method', 30), ('channel', 20),
           ('priority', 20)
),
long AS (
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
SELECT w.column_name, w.max_length::INT AS max_length,
       count(*) FILTER (WHERE length(l.v) > w.max_length)::BIGINT AS violations,
       max(length(l.v))::INT AS longest
FROM widths w LEFT JOIN long l ON l.column_name = w.column_name
GROUP BY w.column_name, w.max_length
