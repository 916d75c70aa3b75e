-- Share of order value per status within each year (status reset in the denominator).
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
cells AS (
    SELECT CASE status WHEN 1 THEN 'En proceso' WHEN 2 THEN 'Aprobado' WHEN 3 THEN 'En espera'
                       WHEN 4 THEN 'Rechazado' WHEN 5 THEN 'Enviado' WHEN 6 THEN 'Cancelado'
                       ELSE 'Desconocido' END AS status,
           CAST(order_date AS DATE) AS day,
           TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS order_total
    FROM cur
    UNION ALL
    SELECT * FROM (VALUES ('En proceso', DATE '2011-01-01', 0.00), ('Aprobado', DATE '2012-01-01', 0.00),
                          ('En espera', DATE '2013-01-01', 0.00), ('Rechazado', DATE '2014-01-01', 0.00),
                          ('Enviado', DATE '2011-01-01', 0.00), ('Cancelado', DATE '2012-01-01', 0.00)) v
),
per_cell AS (
    SELECT CASE WHEN day BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' THEN CAST(year(day) AS INTEGER) END AS year,
           status, CAST(sum(order_total) AS DECIMAL(20,2)) AS order_value
    FROM cells GROUP BY 1, 2
)
SELECT year, status, order_value,
       CASE WHEN coalesce(sum(order_value) OVER (PARTITION BY year), 0) = 0 THEN NULL
            ELSE CAST(order_value AS DOUBLE) / CAST(sum(order_value) OVER (PARTITION BY year) AS DOUBLE) END AS value_share
FROM per_cell
