-- late_delivery_by_state: reference result in DuckDB SQL over the raw tables, at order grain.
WITH orders_timed AS (
    SELECT
        order_id,
        customer_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchased,
        CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT)
            - CAST(floor((epoch_us(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) - epoch_us(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)) / 86400000000.0) AS BIGINT) AS delivery_delay_days
    FROM shop_orders
),
review_totals AS (
    SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS n_scores FROM order_reviews GROUP BY order_id
),
payment_totals AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,3))) AS paid FROM order_payments GROUP BY order_id
),
per_order AS (
    SELECT o.*, coalesce(o.delivery_delay_days > 0, false) AS is_delayed, r.score_sum, r.n_scores, p.paid
    FROM orders_timed o
    LEFT JOIN review_totals r ON o.order_id = r.order_id
    LEFT JOIN payment_totals p ON o.order_id = p.order_id
)
SELECT
    s.customer_state,
    count(*) AS orders,
    count_if(is_delayed) AS late_orders,
    count_if(is_delayed) / count(*) AS late_share,
    avg(delivery_delay_days) AS avg_delay_days,
    CASE WHEN sum(n_scores) > 0 THEN CAST(sum(score_sum) AS DOUBLE) / sum(n_scores) END AS avg_review_score,
    coalesce(CAST(sum(paid) AS DOUBLE), 0.0) AS total_payments
FROM per_order o
JOIN shoppers s ON o.customer_id = s.customer_id
WHERE s.customer_state IS NOT NULL
GROUP BY s.customer_state
