-- Contact numbers with two or more customer identities.
WITH ident AS (
    SELECT customer_contact_number, customer_name, customer_surname, customer_email_address,
           count(*) AS n
    FROM sheet
    WHERE customer_contact_number IS NOT NULL
    GROUP BY ALL
)
SELECT customer_contact_number, count(*)::BIGINT AS variants, sum(n)::BIGINT AS row_count
FROM ident
GROUP BY customer_contact_number
HAVING count(*) > 1
