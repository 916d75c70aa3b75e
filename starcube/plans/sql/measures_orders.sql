-- Order measures by status and year, placeholders counted in rows but not as real orders.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
cells AS (
    SELECT order_id,
           CASE status WHEN 1 THEN 'En proceso' WHEN 2 THEN 'Aprobado' WHEN 3 THEN 'En espera'
                       WHEN 4 THEN 'Rechazado' WHEN 5 THEN 'Enviado' WHEN 6 THEN 'Cancelado'
                       ELSE 'Desconocido' END AS status,
           CAST(order_date AS DATE) AS day,
           TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS order_total
    FROM cur
    UNION ALL
    SELECT * FROM (VALUES
        (-1, 'En proceso', DATE '2011-01-01', 0.00), (-2, 'Aprobado', DATE '2012-01-01', 0.00),
        (-3, 'En espera', DATE '2013-01-01', 0.00), (-4, 'Rechazado', DATE '2014-01-01', 0.00),
        (-5, 'Enviado', DATE '2011-01-01', 0.00), (-6, 'Cancelado', DATE '2012-01-01', 0.00)) v
)
SELECT status,
       CASE WHEN day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(day) AS INTEGER) END AS year,
       CAST(sum(order_total) AS DECIMAL(20,2)) AS order_value,
       count(*) AS order_rows,
       CAST(sum(CASE WHEN order_id >= 0 THEN 1 ELSE 0 END) AS BIGINT) AS real_orders
FROM cells GROUP BY 1, 2
