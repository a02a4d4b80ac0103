-- delay_bucket_impact: reference result in DuckDB SQL over the raw tables, fan-out joins materialised.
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
items_parsed AS (
    SELECT
        order_id,
        order_item_id,
        product_id,
        seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(shipping_limit_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
        price,
        freight_value
    FROM order_items
),
order_facts AS (
    SELECT
        o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
        o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
        s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state,
        i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
        o.order_approval_delay, o.delivery_days, o.estimated_delivery_days, o.delivery_delay_days,
        o.is_delayed, o.is_early
    FROM orders_timed o
    LEFT JOIN shoppers s ON o.customer_id = s.customer_id
    LEFT JOIN items_parsed i ON o.order_id = i.order_id
),
wide AS (
    SELECT f.*, r.review_score, p.payment_value
    FROM order_facts f
    LEFT JOIN order_reviews r ON f.order_id = r.order_id
    LEFT JOIN order_payments p ON f.order_id = p.order_id
),
buckets(delay_bucket, bucket_order) AS (
    VALUES ('On Time', 1), ('1-3 Days', 2), ('4-7 Days', 3), ('8-30 Days', 4), ('30+ Days', 5)
),
measured AS (
    SELECT
        CASE
            WHEN delivery_delay_days > -100 AND delivery_delay_days <= 0 THEN 'On Time'
            WHEN delivery_delay_days > 0 AND delivery_delay_days <= 3 THEN '1-3 Days'
            WHEN delivery_delay_days > 3 AND delivery_delay_days <= 7 THEN '4-7 Days'
            WHEN delivery_delay_days > 7 AND delivery_delay_days <= 30 THEN '8-30 Days'
            WHEN delivery_delay_days > 30 THEN '30+ Days'
        END AS delay_bucket,
        avg(review_score) AS avg_review_score,
        CAST(sum(CAST(payment_value AS DECIMAL(18,3))) AS DOUBLE) / count(payment_value) AS avg_revenue,
        coalesce(CAST(sum(CAST(payment_value AS DECIMAL(18,3))) AS DOUBLE), 0.0) AS total_revenue,
        count(DISTINCT order_id) AS total_order
    FROM wide
    GROUP BY 1
)
SELECT
    b.delay_bucket,
    m.avg_review_score,
    m.avg_revenue,
    coalesce(m.total_revenue, 0.0) AS total_revenue,
    coalesce(m.total_order, 0) AS total_order
FROM buckets b LEFT JOIN measured m ON b.delay_bucket = m.delay_bucket
ORDER BY b.bucket_order
