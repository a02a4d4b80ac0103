-- delay_buckets: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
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
)
SELECT order_id, delivery_delay_days, CASE
            WHEN delivery_delay_days > -100 AND delivery_delay_days <= 0 THEN 'On Time'
            WHEN delivery_delay_days > 0 AND delivery_delay_days <= 3 THEN '1-3 Days'
            WHEN delivery_delay_days > 3 AND delivery_delay_days <= 7 THEN '4-7 Days'
            WHEN delivery_delay_days > 7 AND delivery_delay_days <= 30 THEN '8-30 Days'
            WHEN delivery_delay_days > 30 THEN '30+ Days'
        END AS delay_bucket FROM orders_timed
