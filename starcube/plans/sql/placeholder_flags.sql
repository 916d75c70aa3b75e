-- Real/placeholder flags of every orders fact row, placeholders included.
WITH ids AS (
    SELECT DISTINCT order_id FROM order_header
    UNION ALL SELECT * FROM (VALUES (-1), (-2), (-3), (-4), (-5), (-6)) v(order_id)
)
SELECT CAST(order_id AS BIGINT) AS order_id,
       CAST(CASE WHEN order_id >= 0 THEN 1 ELSE 0 END AS INTEGER) AS is_real,
       CAST(CASE WHEN order_id < 0 THEN order_id END AS BIGINT) AS placeholder_id
FROM ids
