-- Each seller's yearly sales against quota and bonus; sales people have a row for every year.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
sold AS (
    SELECT seller_id, CASE WHEN year(order_date) BETWEEN 2011 AND 2014 THEN year(order_date) END AS year,
           TRY_CAST(round(total_due, 2) AS DECIMAL(10,2)) AS total
    FROM cur WHERE seller_id IS NOT NULL
),
cells AS (
    SELECT seller_id, year FROM sold
    UNION SELECT entity_id, y FROM sales_person, range(2011, 2015) t(y)
),
sums AS (
    SELECT c.seller_id, c.year, count(s.seller_id) AS orders, coalesce(sum(s.total), 0) AS sales
    FROM cells c LEFT JOIN sold s ON s.seller_id = c.seller_id AND s.year IS NOT DISTINCT FROM c.year
    GROUP BY ALL
)
SELECT s.seller_id, s.year, s.orders, s.sales, p.sales_quota, p.bonus,
       CAST(s.sales AS DOUBLE) / nullif(CAST(p.sales_quota AS DOUBLE), 0) AS attainment,
       CAST(p.bonus AS DOUBLE) / nullif(CAST(s.sales AS DOUBLE), 0) AS bonus_share
FROM sums s LEFT JOIN sales_person p ON p.entity_id = s.seller_id
