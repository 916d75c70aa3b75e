-- Order value by month and channel with the year to date and the change from a year earlier.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
cells AS (
    SELECT y AS year, m AS month, c AS channel
    FROM range(2011, 2015) a(y), range(1, 13) b(m), (VALUES ('Internet'), ('Presencial')) d(c)
),
monthly AS (
    SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, c.channel, count(o.order_id) AS orders,
           coalesce(sum(TRY_CAST(round(o.total_due, 2) AS DECIMAL(10,2))), 0) AS order_value
    FROM cells c LEFT JOIN cur o ON year(o.order_date) = c.year AND month(o.order_date) = c.month
         AND CASE WHEN o.online THEN 'Internet' ELSE 'Presencial' END = c.channel
    GROUP BY ALL
)
SELECT m.*, (SELECT sum(order_value) FROM monthly t WHERE t.year = m.year AND t.channel = m.channel AND t.month <= m.month) AS year_to_date,
       p.order_value AS prior_year_value,
       CAST(m.order_value - p.order_value AS DOUBLE) / nullif(CAST(p.order_value AS DOUBLE), 0) AS growth
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month AND p.channel = m.channel
