-- Sales of published shops whose keys differ only in case or trailing spaces.
WITH shops AS (
    SELECT lower(rtrim(continent, ' ')) AS continent, lower(rtrim(country_or_state, ' ')) AS country_or_state,
           lower(rtrim(province_or_city, ' ')) AS province_or_city, lower(rtrim(shop_name, ' ')) AS shop_name, location_id
    FROM wh_location
), grouped AS (
    SELECT *, count(*) OVER same AS members, min(location_id) OVER same AS first_id
    FROM shops WINDOW same AS (PARTITION BY continent, country_or_state, province_or_city, shop_name)
)
SELECT continent, country_or_state, province_or_city, shop_name, members::BIGINT AS members, first_id,
       count(sale_id)::BIGINT AS order_count, coalesce(sum(sale_price), 0)::DECIMAL(20, 2) AS total_revenue,
       (count(sale_id) FILTER (g.location_id <> first_id))::BIGINT AS moved_orders,
       coalesce(sum(sale_price) FILTER (g.location_id <> first_id), 0)::DECIMAL(20, 2) AS moved_revenue
FROM grouped g LEFT JOIN wh_sales s ON s.location_id = g.location_id
WHERE members > 1
GROUP BY 1, 2, 3, 4, 5, 6
