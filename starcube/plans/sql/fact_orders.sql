-- Orders fact: one row per current order (highest revision, then latest modification).
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
)
SELECT order_id,
       CAST(coalesce(seller_id, -1) AS BIGINT) AS seller_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id,
       TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS order_total
FROM cur
