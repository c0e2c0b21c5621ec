-- Published shops whose keys differ only in case or trailing spaces.
SELECT lower(rtrim(continent, ' ')) AS continent, lower(rtrim(country_or_state, ' ')) AS country_or_state,
       lower(rtrim(province_or_city, ' ')) AS province_or_city, lower(rtrim(shop_name, ' ')) AS shop_name,
       count(*)::BIGINT AS members, min(location_id) AS first_id, max(location_id) AS last_id
FROM wh_location
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
