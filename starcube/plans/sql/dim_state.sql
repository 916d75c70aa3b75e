-- State dimension: code without its padding.
SELECT state_id, rtrim(state_code) AS state_code, name, country_code AS country_id FROM state_province
