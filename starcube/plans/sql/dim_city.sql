-- City dimension: one row per address of an employee, repeats kept.
SELECT a.address_id AS city_id, a.city AS name, a.postal_code, a.state_id
FROM entity_address a
WHERE a.entity_id IN (SELECT entity_id FROM employee)
