-- Currency sales fact: seller-assisted lines with the order's currency, rate and amount.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_detail),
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
)
SELECT order_id, currency_id, seller_id, date_id, quantity, unit_price, rate,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * rate AS DECIMAL(32,6)) AS amount
FROM rows
