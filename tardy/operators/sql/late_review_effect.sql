-- late_review_effect: reference result in DuckDB SQL over the raw tables.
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
scores AS (
    SELECT order_id, avg(score) AS score
    FROM (SELECT order_id, review_id, any_value(review_score) AS score FROM order_reviews GROUP BY ALL)
    GROUP BY order_id
),
rows AS (
    SELECT seller_id, is_delayed AS late, score
    FROM pairs JOIN orders_timed USING (order_id) JOIN scores USING (order_id)
    WHERE delivery_delay_days IS NOT NULL AND score IS NOT NULL
),
sellers_both AS (
    SELECT avg(score) FILTER (late) - avg(score) FILTER (NOT late) AS d,
        (count(*) FILTER (late) * count(*) FILTER (NOT late)) / count(*) AS w
    FROM rows GROUP BY seller_id
    HAVING count(*) FILTER (late) > 0 AND count(*) FILTER (NOT late) > 0
)
SELECT count(*) AS pairs, count(*) FILTER (late) AS late_pairs, (SELECT count(*) FROM sellers_both) AS sellers_compared,
    avg(score) FILTER (late) - avg(score) FILTER (NOT late) AS raw_difference,
    (SELECT sum(w * d) / sum(w) FROM sellers_both) AS adjusted_difference
FROM rows
