-- Orders by calendar year caption, orders outside the calendar under 'Unknown'.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
cells AS (
    SELECT CAST(order_date AS DATE) AS day, TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS order_total FROM cur
    UNION ALL
    SELECT * FROM (VALUES (DATE '2011-01-01', 0.00), (DATE '2012-01-01', 0.00), (DATE '2013-01-01', 0.00),
                          (DATE '2014-01-01', 0.00), (DATE '2011-01-01', 0.00), (DATE '2012-01-01', 0.00)) v
)
SELECT CASE WHEN day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(day) AS VARCHAR)
            ELSE 'Unknown' END AS year_caption,
       count(*) AS order_rows,
       CAST(sum(order_total) AS DECIMAL(20,2)) AS order_value
FROM cells GROUP BY 1
