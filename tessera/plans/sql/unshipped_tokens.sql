-- How unshipped sales spell their ship date.
SELECT ship_date AS ship_date_text, count(*)::BIGINT AS row_count
FROM sheet
WHERE ship_date IS NULL OR trim(ship_date, ' ') IN ('N/A', '')
GROUP BY ship_date
