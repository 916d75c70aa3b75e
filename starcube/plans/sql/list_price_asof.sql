-- List price in force for every distinct line with a current order and a product row.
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
    SELECT l.line_id, l.order_id, l.product_id, CAST(o.order_date AS DATE) AS order_date,
           p.list_price AS current_price
    FROM lines l JOIN cur o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
)
SELECT b.line_id, b.order_id, b.product_id, b.order_date,
       CAST(coalesce(h.hist_price, b.current_price) AS DECIMAL(19,4)) AS list_price_used,
       h.hist_price IS NOT NULL AS from_history
FROM base b ASOF LEFT JOIN hist h ON b.product_id = h.product_id AND b.order_date >= h.start_day
