-- Country dimension: code and name as read.
SELECT country_code AS country_id, name FROM country_region
