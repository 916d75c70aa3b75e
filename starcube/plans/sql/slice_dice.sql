-- Price gap of black products sold in person in 2013, by the seller's territory.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
prices AS (
    SELECT product_id, CAST(start_date AS DATE) AS start_day, max(list_price) AS list_price
    FROM price_history GROUP BY ALL
),
sold AS (
    SELECT l.product_id, l.quantity, o.seller_id, CAST(o.order_date AS DATE) AS day, p.list_price AS current_price,
           round(round(l.unit_price * (1 - CAST(l.discount AS DECIMAL(10,4))), 4), 2) AS net_price
    FROM (SELECT DISTINCT * FROM order_detail) l
    JOIN cur o ON o.order_id = l.order_id
    JOIN product p ON p.product_id = l.product_id
    WHERE o.seller_id IS NOT NULL AND year(o.order_date) = 2013 AND NOT o.online AND lower(trim(p.color)) = 'black'
),
priced AS (
    SELECT s.*, coalesce(h.list_price, s.current_price) AS list_price
    FROM sold s ASOF LEFT JOIN prices h ON s.product_id = h.product_id AND s.day >= h.start_day
),
sellers AS (
    SELECT sp.entity_id AS seller_id,
           CASE WHEN sp.territory_id IS NULL THEN 'Sin territorio asignado' ELSE
               CASE lower(rtrim(t.name))
                   WHEN 'northwest' THEN 'Noroeste' WHEN 'northeast' THEN 'Noreste' WHEN 'central' THEN 'Centro'
                   WHEN 'southwest' THEN 'Suroeste' WHEN 'southeast' THEN 'Sureste' WHEN 'canada' THEN 'Canadá'
                   WHEN 'france' THEN 'Francia' WHEN 'germany' THEN 'Alemania' WHEN 'australia' THEN 'Australia'
                   WHEN 'united kingdom' THEN 'Reino Unido' ELSE t.name END
           END AS territory_name
    FROM sales_person sp LEFT JOIN sales_territory t ON t.territory_id = sp.territory_id
    WHERE sp.entity_id IN (SELECT entity_id FROM employee) AND sp.entity_id IN (SELECT entity_id FROM entity_address)
)
SELECT s.territory_name, sum((round(p.list_price, 2) - p.net_price) * p.quantity) AS total_gap, count(*) AS gap_lines,
       CAST(sum((round(p.list_price, 2) - p.net_price) * p.quantity) AS DOUBLE) / count(*) AS avg_gap
FROM priced p LEFT JOIN sellers s ON s.seller_id = p.seller_id
WHERE p.list_price > 0
GROUP BY s.territory_name
