-- seller_risk_history: reference result in DuckDB SQL over the raw tables.
WITH orders_parsed AS (
    SELECT
        order_id,
        customer_id,
        order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_approved_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_carrier_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM shop_orders
),
orders_days AS (
    SELECT
        *,
        CAST(floor((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS order_approval_delay,
        CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
        CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS estimated_delivery_days
    FROM orders_parsed
),
orders_timed AS (
    SELECT
        *,
        delivery_days - estimated_delivery_days AS delivery_delay_days,
        coalesce(delivery_days - estimated_delivery_days > 0, false) AS is_delayed,
        coalesce(delivery_days - estimated_delivery_days < 0, false) AS is_early
    FROM orders_days
),
pairs AS (
    SELECT DISTINCT order_id, seller_id FROM order_items
),
dated AS (
    SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, is_delayed
    FROM pairs JOIN orders_timed USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
months AS (SELECT DISTINCT seller_id, month FROM dated),
summed AS (
    SELECT m.seller_id, m.month, count(*) AS orders, count(*) FILTER (d.is_delayed) AS late_orders
    FROM months m JOIN dated d ON d.seller_id = m.seller_id AND d.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
    GROUP BY ALL
),
rated AS (
    SELECT *, 100.0 * late_orders / orders AS late_pct,
        CASE WHEN 100 * late_orders <= 10 * orders THEN 'Low Risk' WHEN 100 * late_orders <= 30 * orders THEN 'Medium Risk' ELSE 'High Risk' END AS seller_risk
    FROM summed
)
SELECT *, lag(seller_risk) OVER (PARTITION BY seller_id ORDER BY month) AS previous_risk FROM rated
