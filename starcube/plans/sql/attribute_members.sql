-- Home cities of sellers by name; a seller with several addresses lives at the one with the smallest id.
WITH homes AS (
    SELECT sp.entity_id AS seller_id, arg_min(struct_pack(city := a.city), a.address_id).city AS city_name
    FROM sales_person sp JOIN employee e ON e.entity_id = sp.entity_id JOIN entity_address a ON a.entity_id = sp.entity_id
    GROUP BY sp.entity_id
    UNION ALL
    SELECT -1, 'Sin ciudad asignada'
)
SELECT city_name, count(*) AS sellers FROM homes GROUP BY city_name
