-- Each current order's target currency and average rate by rate id; US dollars at 1 otherwise.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
)
SELECT o.order_id, o.rate_id,
       coalesce(r.to_currency, 'USD') AS currency_id,
       CAST(coalesce(r.average_rate, 1) AS DECIMAL(19,4)) AS rate,
       r.rate_id IS NOT NULL AS rate_found
FROM cur o LEFT JOIN currency_rate r ON r.rate_id = o.rate_id
