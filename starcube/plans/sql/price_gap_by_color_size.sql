-- Price gap by the product's colour caption and size.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
prices AS (
    SELECT product_id, CAST(start_date AS DATE) AS start_day, max(list_price) AS list_price
    FROM price_history GROUP BY ALL
),
sold AS (
    SELECT l.product_id, l.quantity, CAST(o.order_date AS DATE) AS day, p.list_price AS current_price,
           CASE lower(rtrim(p.color))
                WHEN 'black' THEN 'Negro' WHEN 'blue' THEN 'Azul' WHEN 'grey' THEN 'Gris'
                WHEN 'red' THEN 'Rojo' WHEN 'white' THEN 'Blanco' WHEN 'yellow' THEN 'Amarillo'
                WHEN 'silver' THEN 'Plateado' WHEN 'silver/black' THEN 'Plateado/Negro'
                WHEN 'multi' THEN 'Multicolor' ELSE 'Sin color definido' END AS color,
           CASE WHEN coalesce(trim(p.size), '') = '' THEN 'Producto sin variación de tamaño' ELSE p.size END AS size,
           round(round(l.unit_price * (1 - CAST(l.discount AS DECIMAL(10,4))), 4), 2) AS net_price
    FROM (SELECT DISTINCT * FROM order_detail) l
    JOIN cur o ON o.order_id = l.order_id
    JOIN product p ON p.product_id = l.product_id
    WHERE o.seller_id IS NOT NULL
),
priced AS (
    SELECT s.*, round(coalesce(h.list_price, s.current_price), 2) AS list_price
    FROM sold s ASOF LEFT JOIN prices h ON s.product_id = h.product_id AND s.day >= h.start_day
    WHERE coalesce(h.list_price, s.current_price) > 0
)
SELECT color, size, count(*) AS gap_lines, sum(quantity) AS units, sum((list_price - net_price) * quantity) AS total_gap,
       sum(list_price) AS list_price_sum, CAST(sum((list_price - net_price) * quantity) AS DOUBLE) / count(*) AS avg_gap
FROM priced GROUP BY color, size
