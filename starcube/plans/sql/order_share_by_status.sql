-- Share of real orders per status within each year (status reset in the denominator).
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
cells AS (
    SELECT order_id,
           CASE status WHEN 1 THEN 'En proceso' WHEN 2 THEN 'Aprobado' WHEN 3 THEN 'En espera'
                       WHEN 4 THEN 'Rechazado' WHEN 5 THEN 'Enviado' WHEN 6 THEN 'Cancelado'
                       ELSE 'Desconocido' END AS status,
           CAST(order_date AS DATE) AS day
    FROM cur
    UNION ALL
    SELECT * FROM (VALUES (-1, 'En proceso', DATE '2011-01-01'), (-2, 'Aprobado', DATE '2012-01-01'),
                          (-3, 'En espera', DATE '2013-01-01'), (-4, 'Rechazado', DATE '2014-01-01'),
                          (-5, 'Enviado', DATE '2011-01-01'), (-6, 'Cancelado', DATE '2012-01-01')) v
),
per_cell AS (
    SELECT CASE WHEN day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(day) AS INTEGER) END AS year,
           status,
           CAST(sum(CASE WHEN order_id >= 0 THEN 1 ELSE 0 END) AS BIGINT) AS real_orders
    FROM cells GROUP BY 1, 2
)
SELECT year, status, real_orders,
       CASE WHEN sum(real_orders) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE real_orders / sum(real_orders) OVER (PARTITION BY year) END AS order_share
FROM per_cell
