-- Measures of three facts by year and colour, for in-person orders of sellers in North America.
-- Only the price gap relates to colours; the other measures repeat beside each.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_detail),
hist AS (
    SELECT product_id, CAST(start_date AS DATE) AS start_day, max(list_price) AS hist_price
    FROM price_history GROUP BY product_id, CAST(start_date AS DATE)
),
base AS (
    SELECT l.order_id, l.line_id, l.product_id, l.quantity, l.unit_price, l.discount,
           o.seller_id, CAST(o.order_date AS DATE) AS order_day, p.list_price AS current_price
    FROM lines l
    JOIN cur o ON o.order_id = l.order_id
    JOIN product p ON p.product_id = l.product_id
    WHERE o.seller_id IS NOT NULL
),
priced AS (
    SELECT b.*, coalesce(h.hist_price, b.current_price) AS list_used
    FROM base b ASOF LEFT JOIN hist h ON b.product_id = h.product_id AND b.order_day >= h.start_day
),
rounded AS (
    SELECT product_id, seller_id, order_id,
           CAST(strftime(order_day, '%Y%m%d') AS INTEGER) AS date_id,
           TRY_CAST(round(list_used, 2) AS DECIMAL(10,2)) AS list_price,
           TRY_CAST(round(round(CAST(unit_price AS DECIMAL(19,4)) * (1 - CAST(discount AS DECIMAL(10,4))), 4), 2)
                    AS DECIMAL(10,2)) AS unit_price,
           CAST(quantity AS INTEGER) AS quantity
    FROM priced WHERE list_used > 0
),
gap AS (
    SELECT product_id, seller_id, order_id, date_id, list_price, unit_price, quantity,
           CAST(list_price - unit_price AS DECIMAL(11,2)) AS unit_gap,
           CAST((list_price - unit_price) * quantity AS DECIMAL(22,2)) AS total_gap
    FROM rounded
),
rows AS (
    SELECT l.order_id, coalesce(r.to_currency, 'USD') AS currency_id, o.seller_id,
           CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_id,
           CAST(l.quantity AS INTEGER) AS quantity,
           TRY_CAST(round(round(CAST(l.unit_price AS DECIMAL(19,4)) * (1 - CAST(l.discount AS DECIMAL(10,4))), 4), 2)
                    AS DECIMAL(10,2)) AS unit_price,
           TRY_CAST(round(coalesce(r.average_rate, 1), 4) AS DECIMAL(10,4)) AS rate
    FROM lines l JOIN cur o ON o.order_id = l.order_id
    LEFT JOIN currency_rate r ON r.rate_id = o.rate_id
    WHERE o.seller_id IS NOT NULL
),
sales AS (
    SELECT order_id, currency_id, seller_id, date_id, quantity, unit_price, rate,
           CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * rate AS DECIMAL(32,6)) AS amount
    FROM rows
),
products AS (
    SELECT product_id, name, product_number,
           CASE WHEN make_flag THEN 'Fabricado' ELSE 'Comprado' END AS production_type,
           CASE lower(rtrim(color))
                WHEN 'black' THEN 'Negro' WHEN 'blue' THEN 'Azul' WHEN 'grey' THEN 'Gris'
                WHEN 'red' THEN 'Rojo' WHEN 'white' THEN 'Blanco' WHEN 'yellow' THEN 'Amarillo'
                WHEN 'silver' THEN 'Plateado' WHEN 'silver/black' THEN 'Plateado/Negro'
                WHEN 'multi' THEN 'Multicolor' ELSE 'Sin color definido' END AS color,
           CASE WHEN size IS NULL OR trim(size) = '' THEN 'Producto sin variación de tamaño' ELSE size END AS size
    FROM product
),
sellers AS (
    SELECT DISTINCT s.entity_id AS seller_id FROM sales_person s
    JOIN employee e ON e.entity_id = s.entity_id JOIN entity_address a ON a.entity_id = s.entity_id
    JOIN sales_territory t ON t.territory_id = s.territory_id
    WHERE lower(rtrim(t.group_name)) = 'north america' OR t.group_name = 'América del Norte'
),
wanted AS (
    SELECT order_id, CASE WHEN year(order_date) BETWEEN 2011 AND 2014 THEN year(order_date) END AS year,
           TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS order_total
    FROM cur WHERE NOT coalesce(online, false) AND seller_id IN (SELECT seller_id FROM sellers)
),
by_year AS (SELECT year, sum(order_total) AS order_value FROM wanted GROUP BY year),
sales_by_year AS (SELECT year, sum(amount) AS sales_amount FROM sales JOIN wanted USING (order_id) GROUP BY year),
gap_by_color AS (
    SELECT year, color, sum(total_gap) AS total_gap
    FROM gap JOIN wanted USING (order_id) JOIN products USING (product_id) GROUP BY year, color
)
SELECT y.year, c.color, CAST(g.total_gap AS DECIMAL(32,2)) AS total_gap, s.sales_amount, y.order_value
FROM by_year y CROSS JOIN (SELECT DISTINCT color FROM products) c
LEFT JOIN sales_by_year s ON s.year IS NOT DISTINCT FROM y.year
LEFT JOIN gap_by_color g ON g.year IS NOT DISTINCT FROM y.year AND g.color = c.color
