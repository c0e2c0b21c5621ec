-- Mean whole days from purchase to ship, both days looked up in the calendar.
SELECT CASE WHEN count(*) > 0
            THEN trunc(sum(s.full_date - p.full_date)::DOUBLE / count(*))::INT END AS avg_days_to_ship
FROM wh_sales f
JOIN wh_calendar p ON p.date_id = f.purchase_date_id
JOIN wh_calendar s ON s.date_id = f.ship_date_id
