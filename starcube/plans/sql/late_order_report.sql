-- Orders modified 60 days or more after their date, or dated after the calendar, by month of modification.
WITH cur AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, modified_ts DESC) = 1
),
marked AS (
    SELECT *, modified_ts >= order_date + INTERVAL 60 DAY AS late, order_date >= DATE '2015-01-01' AS after_end FROM cur
)
SELECT CAST(date_trunc('month', modified_ts) AS DATE) AS modified_month, count(*) AS late_orders,
       count(*) FILTER (late) AS modified_late, count(*) FILTER (after_end) AS after_calendar,
       sum(TRY_CAST(round(total_due, 2) AS DECIMAL(10,2))) AS order_value,
       CAST(min(order_date) AS DATE) AS earliest_order_date
FROM marked WHERE late OR after_end GROUP BY ALL
