-- delivery_promise_backtest: reference result in DuckDB SQL over the raw tables.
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
    SELECT DISTINCT order_id, seller_id, seller_state, customer_state, o.*
    FROM order_items JOIN orders_timed o USING (order_id) JOIN shoppers USING (customer_id) JOIN sellers USING (seller_id)
    WHERE delivery_delay_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
),
promises AS (
    SELECT seller_state, customer_state, count(*) AS past_deliveries, quantile_disc(delivery_days, 0.9) AS promise_days
    FROM pairs
    WHERE order_purchase_timestamp < TIMESTAMP '2018-05-01' AND order_delivered_customer_date < TIMESTAMP '2018-05-01'
    GROUP BY ALL
)
SELECT seller_state, customer_state, past_deliveries, promise_days,
    count(order_id) AS test_deliveries,
    avg(estimated_delivery_days) AS estimate_days,
    100.0 * count(*) FILTER (is_delayed) / nullif(count(order_id), 0) AS estimate_late_pct,
    100.0 * count(*) FILTER (delivery_days > promise_days) / nullif(count(order_id), 0) AS promise_late_pct
FROM promises LEFT JOIN (SELECT * FROM pairs WHERE order_purchase_timestamp >= TIMESTAMP '2018-05-01') USING (seller_state, customer_state)
GROUP BY ALL
