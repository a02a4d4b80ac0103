-- repeat_purchase_after_late: reference result in DuckDB SQL over the raw tables.
WITH orders_timed AS (
    SELECT
        order_id,
        customer_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchased,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS delivered,
        coalesce(CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT)
            - CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) > 0, false) AS is_delayed
    FROM shop_orders
),
located AS (
    SELECT o.*, s.customer_unique_id
    FROM orders_timed o JOIN shoppers s ON o.customer_id = s.customer_id
    WHERE o.purchased IS NOT NULL AND s.customer_unique_id IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY delivered NULLS LAST, order_id) AS rn,
        count(*) OVER (PARTITION BY customer_unique_id) AS n_orders
    FROM located
)
SELECT
    CASE WHEN delivered IS NOT NULL THEN is_delayed END AS first_delivery_late,
    count(*) AS persons,
    count_if(n_orders > 1) AS repeat_persons,
    count_if(n_orders > 1) / count(*) AS repeat_share
FROM ranked
WHERE rn = 1
GROUP BY 1
