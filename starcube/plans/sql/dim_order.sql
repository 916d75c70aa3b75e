-- Order dimension: status and channel captions, date key, total paid; the seller stays empty.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
)
SELECT order_id,
       CAST(NULL AS BIGINT) AS seller_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id,
       CASE status WHEN 1 THEN 'En proceso' WHEN 2 THEN 'Aprobado' WHEN 3 THEN 'En espera'
                   WHEN 4 THEN 'Rechazado' WHEN 5 THEN 'Enviado' WHEN 6 THEN 'Cancelado'
                   ELSE 'Desconocido' END AS status,
       CASE WHEN online THEN 'Internet' ELSE 'Presencial' END AS channel,
       TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS total_paid
FROM cur
