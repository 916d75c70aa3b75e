-- Raw rows the load would drop or mislabel, one count per rule.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_detail)
SELECT 'line_without_order' AS rule, count(*) AS rows FROM lines WHERE order_id NOT IN (SELECT order_id FROM cur)
UNION ALL SELECT 'line_without_product', count(*) FROM lines WHERE product_id NOT IN (SELECT product_id FROM product)
UNION ALL SELECT 'repeated_product', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
          FROM (SELECT count(*) AS n FROM lines GROUP BY order_id, product_id)
UNION ALL SELECT 'unknown_rate', count(*) FROM cur
          WHERE rate_id IS NOT NULL AND rate_id NOT IN (SELECT rate_id FROM currency_rate)
UNION ALL SELECT 'outside_calendar', count(*) FROM cur
          WHERE CAST(order_date AS DATE) < DATE '2011-01-01' OR CAST(order_date AS DATE) > DATE '2014-12-31'
UNION ALL SELECT 'unknown_status', count(*) FROM cur WHERE status NOT BETWEEN 1 AND 6
UNION ALL SELECT 'seller_not_sales_person', count(*) FROM cur
          WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT entity_id FROM sales_person)
UNION ALL SELECT 'channel_mismatch', count(*) FROM cur
          WHERE (online AND seller_id IS NOT NULL) OR (NOT online AND seller_id IS NULL)
