-- Order lines by year and by what keeps them from the price gap fact.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
hist AS (
    SELECT product_id, CAST(start_date AS DATE) AS start_day, max(list_price) AS hist_price
    FROM price_history GROUP BY ALL
),
lines AS (
    SELECT l.*, o.order_id AS found, o.seller_id, CAST(o.order_date AS DATE) AS day, p.product_id AS known, p.list_price
    FROM (SELECT DISTINCT * FROM order_detail) l
    LEFT JOIN cur o ON o.order_id = l.order_id LEFT JOIN product p ON p.product_id = l.product_id
),
judged AS (
    SELECT CASE WHEN year(day) BETWEEN 2011 AND 2014 THEN year(day) END AS year, l.order_id, l.quantity,
           TRY_CAST(round(round(unit_price * (1 - CAST(discount AS DECIMAL(10,4))), 4), 2) AS DECIMAL(10,2)) AS net,
           CASE WHEN found IS NULL THEN 'no_order' WHEN seller_id IS NULL THEN 'no_seller' WHEN known IS NULL THEN 'no_product'
                WHEN coalesce(h.hist_price, l.list_price) > 0 THEN 'in_price_gap' ELSE 'no_list_price' END AS outcome
    FROM lines l ASOF LEFT JOIN hist h ON l.product_id = h.product_id AND l.day >= h.start_day
)
SELECT year, outcome, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * net) AS DECIMAL(32,2)) AS net_sales
FROM judged GROUP BY year, outcome
