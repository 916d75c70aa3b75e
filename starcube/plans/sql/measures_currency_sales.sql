-- Currency sales measures by currency and calendar year, with the local/foreign split.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_detail),
fact AS (
    SELECT coalesce(r.to_currency, 'USD') AS currency_id, CAST(o.order_date AS DATE) AS order_day,
           CAST(l.quantity AS INTEGER) AS quantity,
           TRY_CAST(round(round(CAST(l.unit_price AS DECIMAL(19,4)) * (1 - CAST(l.discount AS DECIMAL(10,4))), 4), 2)
                    AS DECIMAL(10,2)) AS unit_price,
           TRY_CAST(round(coalesce(r.average_rate, 1), 4) AS DECIMAL(10,4)) AS rate
    FROM lines l JOIN cur o ON o.order_id = l.order_id
    LEFT JOIN currency_rate r ON r.rate_id = o.rate_id
    WHERE o.seller_id IS NOT NULL
),
amounts AS (SELECT *, CAST(quantity AS DECIMAL(10,0)) * unit_price * rate AS amount FROM fact)
SELECT currency_id,
       CASE WHEN order_day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(order_day) AS INTEGER) END AS year,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(unit_price) AS DECIMAL(20,2)) AS sale_price_sum,
       CAST(sum(amount) AS DECIMAL(38,6)) AS sales_amount,
       count(*) AS sale_lines,
       CAST(sum(rate) AS DECIMAL(20,4)) AS rate_sum,
       CAST(sum(CASE WHEN currency_id = 'USD' THEN amount ELSE 0 END) AS DECIMAL(38,6)) AS local_amount,
       CAST(sum(CASE WHEN currency_id = 'USD' THEN 0 ELSE amount END) AS DECIMAL(38,6)) AS foreign_amount
FROM amounts GROUP BY 1, 2
