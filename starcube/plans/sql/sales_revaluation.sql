-- Currency sales by year at the year's last rate, beside their dollar value.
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
),
fact AS (
    SELECT order_id, currency_id, seller_id, date_id, quantity, unit_price, rate,
           CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * rate AS DECIMAL(32,6)) AS amount
    FROM rows
),
closing AS (
    SELECT year(rate_date) AS year, to_currency, end_of_day_rate FROM currency_rate
    QUALIFY row_number() OVER (PARTITION BY year(rate_date), to_currency ORDER BY rate_date DESC, rate_id DESC) = 1
),
sums AS (
    SELECT CASE WHEN date_id // 10000 BETWEEN 2011 AND 2014 THEN date_id // 10000 END AS year, currency_id,
           CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(20,2)) AS dollar_sales,
           CAST(sum(amount) AS DECIMAL(38,6)) AS sales_amount
    FROM fact GROUP BY ALL
),
rated AS (
    SELECT s.*, CAST(CASE WHEN currency_id = 'USD' THEN 1 ELSE end_of_day_rate END AS DECIMAL(12,4)) AS closing_rate
    FROM sums s LEFT JOIN closing c ON c.year = s.year AND c.to_currency = s.currency_id
)
SELECT year, currency_id, dollar_sales, sales_amount, closing_rate, dollar_sales * closing_rate AS revalued_amount,
       dollar_sales * closing_rate - sales_amount AS exchange_effect
FROM rated
