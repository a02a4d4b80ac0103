-- review_answer_latency: reference result in DuckDB SQL over the raw tables.
WITH orders_timed AS (
    SELECT
        order_id,
        CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT)
            - CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) AS d
    FROM shop_orders
),
buckets AS (
    SELECT order_id,
        CASE
            WHEN d > -100 AND d <= 0 THEN 'On Time'
            WHEN d > 0 AND d <= 3 THEN '1-3 Days'
            WHEN d > 3 AND d <= 7 THEN '4-7 Days'
            WHEN d > 7 AND d <= 30 THEN '8-30 Days'
            WHEN d > 30 THEN '30+ Days'
        END AS delay_bucket
    FROM orders_timed
),
answered AS (
    SELECT order_id, review_score,
        CAST(floor((epoch_us(CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(review_answer_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(review_creation_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) AS answer_days
    FROM order_reviews
)
SELECT
    a.review_score,
    b.delay_bucket,
    count(*) AS reviews,
    avg(a.answer_days) AS avg_answer_days,
    quantile_cont(a.answer_days, 0.5) AS median_answer_days
FROM answered a JOIN buckets b ON a.order_id = b.order_id
WHERE a.answer_days IS NOT NULL AND a.review_score IS NOT NULL AND b.delay_bucket IS NOT NULL
GROUP BY a.review_score, b.delay_bucket
