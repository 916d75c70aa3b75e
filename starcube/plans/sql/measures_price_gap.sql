-- Price gap measures by product and calendar year (null year outside the calendar).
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
    SELECT l.product_id, l.quantity, l.unit_price, l.discount,
           CAST(o.order_date AS DATE) AS order_day, p.list_price AS current_price
    FROM lines l JOIN cur o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
    WHERE o.seller_id IS NOT NULL
),
priced AS (
    SELECT b.*, coalesce(h.hist_price, b.current_price) AS list_used
    FROM base b ASOF LEFT JOIN hist h ON b.product_id = h.product_id AND b.order_day >= h.start_day
),
fact AS (
    SELECT product_id, order_day, CAST(quantity AS INTEGER) AS quantity,
           TRY_CAST(round(list_used, 2) AS DECIMAL(10,2)) AS list_price,
           TRY_CAST(round(round(CAST(unit_price AS DECIMAL(19,4)) * (1 - CAST(discount AS DECIMAL(10,4))), 4), 2)
                    AS DECIMAL(10,2)) AS unit_price
    FROM priced WHERE list_used > 0
)
SELECT product_id,
       CASE WHEN order_day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(order_day) AS INTEGER) END AS year,
       CAST(sum(list_price) AS DECIMAL(20,2)) AS list_price_sum,
       CAST(sum(unit_price) AS DECIMAL(20,2)) AS unit_price_sum,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(list_price - unit_price) AS DECIMAL(21,2)) AS unit_gap_sum,
       CAST(sum((list_price - unit_price) * quantity) AS DECIMAL(32,2)) AS total_gap,
       count(*) AS gap_lines
FROM fact GROUP BY 1, 2
