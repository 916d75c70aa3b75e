-- Amount of each seller-assisted line in its order's currency, at the net price and without the discount.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
rated AS (
    SELECT l.line_id, coalesce(r.to_currency, 'USD') AS currency_id,
           CAST(round(coalesce(r.average_rate, 1), 4) AS DECIMAL(10,4)) AS rate,
           CAST(l.quantity AS DECIMAL(5,0)) AS quantity, l.unit_price,
           CAST(round(round(l.unit_price * (1 - CAST(l.discount AS DECIMAL(10,4))), 4), 2) AS DECIMAL(10,2)) AS net_price
    FROM (SELECT DISTINCT * FROM order_detail) l JOIN cur o ON o.order_id = l.order_id
    LEFT JOIN currency_rate r ON r.rate_id = o.rate_id
    WHERE o.seller_id IS NOT NULL
)
SELECT line_id, currency_id, rate, quantity * net_price * rate AS amount, quantity * unit_price * rate AS list_amount
FROM rated
