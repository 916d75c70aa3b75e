-- Average exchange rate of seller-assisted lines by currency and month; no month outside the calendar.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
rated AS (
    SELECT coalesce(r.to_currency, 'USD') AS currency_id, round(coalesce(r.average_rate, 1), 4) AS rate,
           CASE WHEN year(o.order_date) BETWEEN 2011 AND 2014 THEN o.order_date END AS day
    FROM (SELECT DISTINCT * FROM order_detail) l JOIN cur o ON o.order_id = l.order_id
    LEFT JOIN currency_rate r ON r.rate_id = o.rate_id
    WHERE o.seller_id IS NOT NULL
)
SELECT currency_id, year(day) AS year, month(day) AS month, count(*) AS sale_lines,
       sum(rate) AS rate_sum, CAST(sum(rate) AS DOUBLE) / count(*) AS avg_rate
FROM rated GROUP BY ALL
