-- Price gap fact: list price in force on the order date (as-of join over the price history,
-- ties on a start date taking the highest price) against the net price charged.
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
)
SELECT product_id, seller_id, order_id, date_id, list_price, unit_price, quantity,
       CAST(list_price - unit_price AS DECIMAL(11,2)) AS unit_gap,
       CAST((list_price - unit_price) * quantity AS DECIMAL(22,2)) AS total_gap
FROM rounded
